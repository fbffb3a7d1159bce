SELECT row_id,
    if(isfinite(x1), x1, (SELECT avg(x1) FROM train_rows WHERE isfinite(x1))) AS x1,
    if(isfinite(x4), x4, (SELECT avg(x4) FROM train_rows WHERE isfinite(x4))) AS x4,
    visits::DOUBLE AS visits, flag::DOUBLE AS flag,
    if(channel IN ('web', 'app', 'phone', 'store', 'agent'), channel, '') AS channel,
    CASE WHEN coalesce(sku, '') = '' THEN '' WHEN count(*) OVER (PARTITION BY sku) < 2 THEN '_other_'
        ELSE sku END AS sku,
    if(grade IN ('low', 'mid', 'high'), grade, '') AS grade
FROM train_rows
