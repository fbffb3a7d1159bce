WITH history AS (
    SELECT *, lag(y1, 1) OVER series AS previous, lag(y1, 2) OVER series AS before_previous
    FROM series_points WHERE ts IS NOT NULL AND isfinite(y1)
    WINDOW series AS (PARTITION BY series_id ORDER BY ts, point_id)
),
errors AS (
    SELECT series_id,
        intercept + trend * (trained_rows + epoch(ts - trained_until) / step_seconds)
        + lag1 * previous + lag2 * before_previous + x_weight * if(isfinite(x), x, 0) - y1 AS error
    FROM history JOIN saved_forecasters USING (series_id)
    WHERE ts > trained_until AND before_previous IS NOT NULL
)
SELECT series_id, count(*) AS total, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY series_id
