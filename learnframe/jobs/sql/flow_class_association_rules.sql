WITH used AS (
    SELECT 'channel=' || nullif(channel, '') AS a, 'flag=' || flag AS b,
        'sku=' || nullif(sku, '') AS c, 'stratum=' || nullif(stratum, '') AS d,
        'grade=' || grade AS consequence
    FROM train_rows WHERE grade IN ('low', 'mid', 'high')
),
joint AS (
    SELECT concat_ws(',', a, b, c, d) AS premise, consequence, count(*) AS support,
        sum(count(*)) OVER (PARTITION BY a, b, c, d) AS premise_rows
    FROM used GROUP BY consequence, CUBE (a, b, c, d)
    HAVING list_count([a, b, c, d]) = 4 - bit_count(grouping(a, b, c, d))
),
labels AS (
    SELECT consequence, count(*) AS label_rows, sum(count(*)) OVER () AS all_rows
    FROM used GROUP BY consequence
)
SELECT premise, consequence, support, support / premise_rows AS confidence,
    confidence * all_rows / label_rows AS lift,
    support / all_rows - premise_rows / all_rows * label_rows / all_rows AS leverage,
    (1 - label_rows / all_rows) / nullif(1 - confidence, 0) AS conviction
FROM joint JOIN labels USING (consequence)
WHERE premise <> '' AND 200 * support >= all_rows
    AND 10 * support * all_rows >= 11 * premise_rows * label_rows
