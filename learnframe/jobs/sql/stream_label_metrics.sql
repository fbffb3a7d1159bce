-- The exact areas. The stream's equal them until a label has over a thousand different scores.
WITH logged AS (
    SELECT scorer, list_position(['low', 'mid', 'high'], grade) AS actual,
        [CASE WHEN isfinite(p) THEN p ELSE 0 END
            FOR p IN [predicted_grade_low, predicted_grade_mid, predicted_grade_high]] AS shares
    FROM prediction_log
    WHERE scorer IS NOT NULL AND grade IN ('low', 'mid', 'high')
), judged AS (
    SELECT scorer, ['low', 'mid', 'high'][k] AS label, shares[k] AS score, actual = k AS positive,
        if(list_max(shares) > 0, list_position(shares, list_max(shares)) = k, NULL) AS chosen
    FROM logged, unnest([1, 2, 3]) AS labels(k)
), ranked AS (
    SELECT *, count_if(positive) OVER from_top AS hits, count(*) OVER from_top AS reached,
        count_if(NOT positive) OVER (PARTITION BY scorer, label, score) AS tied
    FROM judged
    WINDOW from_top AS (PARTITION BY scorer, label ORDER BY score DESC)
), counted AS (
    SELECT scorer, label,
        count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
        count(*) FILTER (positive AND chosen) AS tp,
        count(*) FILTER (NOT positive AND chosen) AS fp,
        count(*) FILTER (positive AND NOT chosen) AS fn,
        count(*) FILTER (NOT positive AND NOT chosen) AS tn,
        avg(reached - hits - tied / 2) FILTER (positive) AS outranked,
        avg(hits / reached) FILTER (positive) AS prc_area
    FROM ranked
    GROUP BY ALL
)
SELECT scorer, label, positives, negatives,
    tp / nullif(tp + fn, 0) AS tp_rate, fp / nullif(fp + tn, 0) AS fp_rate,
    tp / nullif(tp + fp, 0) AS precision,
    2 * precision * tp_rate / nullif(precision + tp_rate, 0) AS f_measure,
    (tp * tn - fp * fn)
        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc,
    1 - outranked / nullif(negatives, 0) AS roc_area, prc_area
FROM counted
