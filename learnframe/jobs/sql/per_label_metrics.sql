WITH judged AS (
    SELECT *, grade IN ('low', 'mid', 'high') AS is_labelled,
        if(isfinite(predicted_grade_low), predicted_grade_low, 0) AS low,
        if(isfinite(predicted_grade_mid), predicted_grade_mid, 0) AS mid,
        if(isfinite(predicted_grade_high), predicted_grade_high, 0) AS high,
        CASE WHEN greatest(low, mid, high) <= 0 THEN NULL WHEN low >= greatest(mid, high) THEN 'low'
            WHEN mid >= high THEN 'mid' ELSE 'high' END AS predicted
    FROM prediction_log
),
counts AS (
    SELECT label,
        count(*) FILTER (is_labelled AND grade = label AND predicted = label) AS tp,
        count(*) FILTER (is_labelled AND grade <> label AND predicted = label) AS fp,
        count(*) FILTER (is_labelled AND grade = label AND predicted <> label) AS fn,
        count(*) FILTER (is_labelled AND grade <> label AND predicted <> label) AS tn
    FROM (SELECT *, unnest(['low', 'mid', 'high']) AS label FROM judged)
    GROUP BY label
)
SELECT *, tp / nullif(tp + fn, 0) AS tp_rate, fp / nullif(fp + tn, 0) AS fp_rate,
    tp / nullif(tp + fp, 0) AS "precision", tp_rate AS recall,
    2 * "precision" * recall / nullif("precision" + recall, 0) AS f_measure,
    (tp::DOUBLE * tn - fp::DOUBLE * fn)
        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
FROM counts
