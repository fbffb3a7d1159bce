WITH scores AS (
    SELECT grade, unnest(['low', 'mid', 'high']) AS label,
        unnest([predicted_grade_low, predicted_grade_mid, predicted_grade_high]) AS logged
    FROM prediction_log WHERE grade IN ('low', 'mid', 'high')
),
ranked AS (
    SELECT label, grade = label AS is_positive,
        rank() OVER (PARTITION BY label ORDER BY p)
            + (count(*) OVER (PARTITION BY label, p) - 1) / 2 AS mid_rank,
        avg((grade = label)::INT) OVER (PARTITION BY label ORDER BY p DESC) AS precision_here
    FROM (SELECT *, if(isfinite(logged), logged, 0) AS p FROM scores)
)
SELECT label, count(*) FILTER (is_positive) AS positives, count(*) - positives AS negatives,
    (avg(mid_rank) FILTER (is_positive) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_area,
    avg(precision_here) FILTER (is_positive) AS prc_area
FROM ranked
GROUP BY label
