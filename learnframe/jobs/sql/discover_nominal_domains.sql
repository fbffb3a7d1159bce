SELECT field_name, field_value,
    row_number() OVER (PARTITION BY field_name ORDER BY field_value) - 1 AS value_index,
    count(*) AS n
FROM (
    UNPIVOT train_rows ON stratum, channel, sku, ticket, feed, grade
    INTO NAME field_name VALUE field_value
)
WHERE field_value <> ''
GROUP BY field_name, field_value
