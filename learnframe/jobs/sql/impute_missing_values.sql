WITH channels AS (SELECT channel, count(*) AS n FROM train_rows WHERE channel <> '' GROUP BY ALL),
skus AS (SELECT sku, count(*) AS n FROM train_rows WHERE sku <> '' GROUP BY ALL)
SELECT row_id,
    if(isfinite(x1), x1, (SELECT avg(x1) FROM train_rows WHERE isfinite(x1))) AS x1,
    if(isfinite(x2), x2, (SELECT avg(x2) FROM train_rows WHERE isfinite(x2))) AS x2,
    if(isfinite(x3), x3, (SELECT avg(x3) FROM train_rows WHERE isfinite(x3))) AS x3,
    if(isfinite(x4), x4, (SELECT avg(x4) FROM train_rows WHERE isfinite(x4))) AS x4,
    if(isfinite(x5), x5, (SELECT avg(x5) FROM train_rows WHERE isfinite(x5))) AS x5,
    (SELECT avg(x6) FROM train_rows WHERE isfinite(x6)) AS x6,
    coalesce(visits, (SELECT avg(visits) FROM train_rows)) AS visits,
    coalesce(flag::INT, (SELECT avg(flag::INT) FROM train_rows)) AS flag,
    if(channel IN (SELECT channel FROM channels), channel,
        (SELECT first(channel ORDER BY n DESC, channel) FROM channels)) AS channel,
    if(sku IN (SELECT sku FROM skus), sku, (SELECT first(sku ORDER BY n DESC, sku) FROM skus)) AS sku
FROM test_rows
