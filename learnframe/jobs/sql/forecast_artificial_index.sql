WITH RECURSIVE primed AS (
    SELECT series_id, count(*) AS n, list(y1 ORDER BY point_id DESC) AS latest
    FROM series_points WHERE isfinite(y1)
    GROUP BY series_id HAVING n >= 2
),
path AS (
    SELECT series_id, 0 AS step, greatest(n - trained_rows, 0) AS time_offset,
        greatest(n, trained_rows) AS time_index, latest[1] AS y1, latest[2] AS previous
    FROM primed JOIN saved_forecasters USING (series_id)
    UNION ALL
    SELECT series_id, step + 1, time_offset, time_index + 1,
        intercept + trend * (time_index + 1) + lag1 * y1 + lag2 * previous, y1
    FROM path JOIN saved_forecasters USING (series_id) WHERE step < 3
)
SELECT series_id, step, time_offset, time_index, y1 FROM path WHERE step > 0
