WITH judged AS (
    SELECT *, grade IN ('low', 'mid', 'high') AS is_labelled,
        if(isfinite(predicted_grade_low), predicted_grade_low, 0) AS low,
        if(isfinite(predicted_grade_mid), predicted_grade_mid, 0) AS mid,
        if(isfinite(predicted_grade_high), predicted_grade_high, 0) AS high,
        CASE WHEN greatest(low, mid, high) <= 0 THEN NULL WHEN low >= greatest(mid, high) THEN 'low'
            WHEN mid >= high THEN 'mid' ELSE 'high' END AS predicted
    FROM prediction_log
),
classified AS (
    SELECT grade, predicted,
        unnest([low - (grade = 'low')::INT, mid - (grade = 'mid')::INT, high - (grade = 'high')::INT])
            AS error,
        unnest(['low', 'mid', 'high']) AS label
    FROM judged WHERE is_labelled AND predicted IS NOT NULL
),
chance AS (
    SELECT avg((grade = label)::INT) * avg((predicted = label)::INT) AS p
    FROM classified GROUP BY label
)
SELECT count(*) AS total, total - count(predicted) AS unclassified,
    count(*) FILTER (grade = predicted) AS correct,
    count(*) FILTER (grade <> predicted) AS incorrect,
    100 * correct / nullif(total, 0) AS percent_correct,
    100 * incorrect / nullif(total, 0) AS percent_incorrect,
    1 - incorrect / nullif(count(predicted) * (SELECT 1 - sum(p) FROM chance), 0) AS kappa,
    (SELECT avg(abs(error)) FROM classified) AS mae,
    (SELECT sqrt(avg(error * error)) FROM classified) AS rmse
FROM judged WHERE is_labelled
