WITH cases AS (
    SELECT stratum, grade, x1, x2, x3, x4, true AS is_old FROM train_rows
    UNION ALL
    SELECT stratum, grade, x1, x2, x3, x4, false FROM test_rows
),
measures AS (UNPIVOT cases ON x1, x2, x3, x4 INTO NAME field_name VALUE x)
SELECT stratum, grade, field_name, count(*) AS n, avg(x) AS mean,
    if(n > 1, greatest(stddev_samp(x), 0.001), NULL) AS sd,
    CASE WHEN bool_and(is_old) THEN 'unchanged' WHEN bool_or(is_old) THEN 'updated'
        ELSE 'inserted' END AS status
FROM measures
WHERE stratum <> '' AND grade IN ('low', 'mid', 'high') AND isfinite(x)
GROUP BY stratum, grade, field_name
