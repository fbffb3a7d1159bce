WITH entries AS (
    SELECT stratum, grade, unnest(['grade', 'channel', 'x1', 'x2']) AS field_name,
        unnest(['', nullif(channel, ''), '', '']) AS field_value, unnest([NULL, NULL, x1, x2]) AS x
    FROM train_rows WHERE stratum <> '' AND grade IN ('low', 'mid', 'high')
)
SELECT stratum, grade, field_name, field_value, count(*) AS n, avg(x) AS mean,
    if(count(x) > 1, greatest(stddev_samp(x), 0.001), NULL) AS sd
FROM entries
WHERE if(field_name IN ('x1', 'x2'), isfinite(x), field_value IS NOT NULL)
GROUP BY stratum, grade, field_name, field_value
