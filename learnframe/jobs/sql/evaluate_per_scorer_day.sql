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
)
SELECT scorer, scored_at::DATE AS scored_on, count(*) FILTER (is_labelled) AS labelled,
    count(*) FILTER (is_labelled AND predicted IS NULL) AS unclassified,
    count(*) FILTER (grade = predicted) AS correct,
    100 * correct / nullif(labelled, 0) AS percent_correct,
    count(truth) AS measured, sqrt(avg((guess - truth) ** 2)) AS rmse,
    if(min(guess) < max(guess) AND min(truth) < max(truth), corr(guess, truth), NULL) AS correlation
FROM pairs
WHERE scorer IS NOT NULL AND scored_at IS NOT NULL
GROUP BY scorer, scored_on
