WITH primed AS (
    SELECT series_id, count(*) AS primed_rows, max(ts) AS last_ts,
        list(y1 ORDER BY ts DESC, point_id DESC) AS latest
    FROM series_points WHERE ts IS NOT NULL AND isfinite(y1)
    GROUP BY series_id HAVING primed_rows >= 2
)
SELECT series_id, primed_rows, last_ts + to_seconds(step_seconds) AS next_ts,
    intercept + trend * (trained_rows + epoch(next_ts - trained_until) / step_seconds)
        + lag1 * latest[1] + lag2 * latest[2] AS next_y1
FROM primed JOIN saved_forecasters USING (series_id)
