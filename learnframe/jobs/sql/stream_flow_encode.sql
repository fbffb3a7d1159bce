WITH domains AS (
    SELECT field_name, list(DISTINCT field_value ORDER BY field_value) AS legal
    FROM (
        UNPIVOT (SELECT * FROM train_rows ORDER BY row_id LIMIT 100) ON channel, sku, grade
        INTO NAME field_name VALUE field_value
    )
    WHERE field_value <> '' GROUP BY field_name
)
SELECT row_id, if(isfinite(x1), x1, NULL) AS x1, flag::DOUBLE AS flag,
    list_position((SELECT legal FROM domains WHERE field_name = 'channel'), channel) - 1
        AS channel_index,
    list_position((SELECT legal FROM domains WHERE field_name = 'sku'), sku) - 1 AS sku_index,
    list_position((SELECT legal FROM domains WHERE field_name = 'grade'), grade) - 1 AS grade_index
FROM train_rows
