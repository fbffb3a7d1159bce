WITH judged AS (
    SELECT *, grade IN ('low', 'mid', 'high') AS is_labelled,
        if(isfinite(predicted_grade_low), predicted_grade_low, 0) AS low,
        if(isfinite(predicted_grade_mid), predicted_grade_mid, 0) AS mid,
        if(isfinite(predicted_grade_high), predicted_grade_high, 0) AS high,
        CASE WHEN greatest(low, mid, high) <= 0 THEN NULL WHEN low >= greatest(mid, high) THEN 'low'
            WHEN mid >= high THEN 'mid' ELSE 'high' END AS predicted
    FROM prediction_log
),
pairs AS (
    SELECT *, isfinite(amount) AND isfinite(predicted_amount) AS is_measured,
        if(is_measured, amount, NULL) AS truth, if(is_measured, predicted_amount, NULL) AS guess
    FROM judged
),
chance AS (
    SELECT scorer, avg((grade = label)::INT) * avg((predicted = label)::INT) AS p
    FROM (SELECT *, unnest(['low', 'mid', 'high']) AS label FROM judged)
    WHERE is_labelled AND predicted IS NOT NULL
    GROUP BY scorer, label
)
SELECT scorer, count(*) FILTER (is_labelled) AS total,
    count(*) FILTER (is_labelled AND predicted IS NULL) AS unclassified,
    count(*) FILTER (grade = predicted) AS correct,
    100 * correct / nullif(total, 0) AS percent_correct,
    (correct / nullif(total - unclassified, 0) - agreement) / nullif(1 - agreement, 0) AS kappa,
    count(truth) AS measured, avg(abs(guess - truth)) AS mae, sqrt(avg((guess - truth) ** 2)) AS rmse
FROM pairs LEFT JOIN (SELECT scorer, sum(p) AS agreement FROM chance GROUP BY scorer) USING (scorer)
WHERE scorer IS NOT NULL
GROUP BY scorer, agreement
