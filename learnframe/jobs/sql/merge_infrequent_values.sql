WITH cases AS (
    SELECT 'train' AS origin, row_id, channel, sku, ticket FROM train_rows
    UNION ALL
    SELECT 'test', row_id, channel, sku, ticket FROM test_rows
)
SELECT origin, row_id,
    CASE count(nullif(channel, '')) FILTER (origin = 'train') OVER (PARTITION BY channel)
        WHEN 0 THEN NULL WHEN 1 THEN '_other_' ELSE channel END AS channel,
    CASE count(nullif(sku, '')) FILTER (origin = 'train') OVER (PARTITION BY sku)
        WHEN 0 THEN NULL WHEN 1 THEN '_other_' ELSE sku END AS sku,
    CASE count(nullif(ticket, '')) FILTER (origin = 'train') OVER (PARTITION BY ticket)
        WHEN 0 THEN NULL WHEN 1 THEN '_other_' ELSE ticket END AS ticket
FROM cases
