WITH judged AS (
    SELECT *, grade IN ('low', 'mid', 'high') AS is_labelled,
        if(isfinite(predicted_grade_low), predicted_grade_low, 0) AS low,
        if(isfinite(predicted_grade_mid), predicted_grade_mid, 0) AS mid,
        if(isfinite(predicted_grade_high), predicted_grade_high, 0) AS high,
        CASE WHEN greatest(low, mid, high) <= 0 THEN NULL WHEN low >= greatest(mid, high) THEN 'low'
            WHEN mid >= high THEN 'mid' ELSE 'high' END AS predicted
    FROM prediction_log
),
cells AS (
    SELECT grade, unnest(['low', 'mid', 'high']) AS predicted
    FROM (VALUES ('low'), ('mid'), ('high')) AS labels(grade)
)
SELECT grade AS actual, predicted, count(prediction_id) AS n
FROM cells LEFT JOIN judged USING (grade, predicted)
GROUP BY ALL
