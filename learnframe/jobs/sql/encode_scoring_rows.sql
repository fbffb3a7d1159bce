WITH found AS (
    SELECT field_name, list(DISTINCT field_value ORDER BY field_value) AS seen
    FROM (UNPIVOT train_rows ON channel, sku, grade INTO NAME field_name VALUE field_value)
    WHERE field_value <> '' GROUP BY field_name
),
domains AS (
    SELECT field_name,
        CASE WHEN nominal_values <> '' THEN regexp_split_to_array(trim(nominal_values), ' *, *')
            ELSE seen END AS legal
    FROM field_specs LEFT JOIN found USING (field_name) WHERE setup = 'main'
)
SELECT request_id, if(isfinite(COLUMNS('^x[1-4]$')), COLUMNS('^x[1-4]$'), NULL),
    NULL::DOUBLE AS x5, NULL::DOUBLE AS x6, visits::DOUBLE AS visits, flag::DOUBLE AS flag,
    list_position((SELECT legal FROM domains WHERE field_name = 'channel'), channel) - 1
        AS channel_index,
    list_position((SELECT legal FROM domains WHERE field_name = 'sku'), sku) - 1 AS sku_index
FROM score_rows
