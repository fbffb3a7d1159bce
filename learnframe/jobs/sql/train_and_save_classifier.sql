WITH labels(grade) AS (VALUES ('low'), ('mid'), ('high')),
labelled AS (SELECT * FROM train_rows SEMI JOIN labels USING (grade)),
counts AS (
    SELECT grade, 'grade' AS field_name, '' AS field_value, count(row_id) AS n, '' AS among
    FROM labels LEFT JOIN labelled USING (grade) GROUP BY ALL
    UNION ALL
    SELECT grade, 'channel', channel, count(row_id), grade
    FROM (SELECT grade, unnest(['web', 'app', 'phone', 'store', 'agent']) AS channel FROM labels)
    LEFT JOIN labelled USING (grade, channel) GROUP BY ALL
),
measures AS (
    SELECT grade, unnest(['x1', 'x2', 'x3', 'x4', 'x5', 'x6']) AS field_name,
        unnest([x1, x2, x3, x4, x5, x6]) AS x
    FROM labels LEFT JOIN labelled USING (grade)
)
SELECT grade, field_name, field_value, n,
    (n + 1) / sum(n + 1) OVER (PARTITION BY among) AS probability,
    NULL::DOUBLE AS mean, NULL::DOUBLE AS sd
FROM counts
UNION ALL
SELECT grade, field_name, '', count(x), NULL, avg(x),
    if(count(x) > 1, greatest(stddev_samp(x), 0.001), NULL)
FROM (SELECT * REPLACE (if(isfinite(x), x, NULL) AS x) FROM measures)
GROUP BY grade, field_name
