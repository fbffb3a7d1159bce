WITH history AS (
    SELECT series_id, ts, y1, epoch(ts - max(ts) OVER (PARTITION BY series_id)) AS seconds
    FROM series_points WHERE ts IS NOT NULL AND isfinite(y1)
),
gaps AS (
    SELECT series_id, epoch_us(ts - lag(ts) OVER (PARTITION BY series_id ORDER BY ts)) AS gap
    FROM (SELECT DISTINCT series_id, ts FROM history)
),
periods AS (
    SELECT series_id, first(gap ORDER BY n DESC, gap) AS period
    FROM (SELECT series_id, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL)
    GROUP BY series_id
),
trends AS (
    SELECT series_id, max(ts) AS last_ts, regr_intercept(y1, seconds) AS level,
        regr_slope(y1, seconds) AS slope, unnest([1, 2, 3]) AS step
    FROM history GROUP BY series_id
)
SELECT series_id, step, last_ts + to_microseconds(step * period) AS ts,
    level + slope * step * period / 1e6 AS y1
FROM trends JOIN periods USING (series_id)
