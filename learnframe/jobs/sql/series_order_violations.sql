SELECT point_id, series_id, ts,
    lag(point_id) OVER series AS previous_point_id, lag(ts) OVER series AS previous_ts
FROM series_points WHERE ts IS NOT NULL
WINDOW series AS (PARTITION BY series_id ORDER BY point_id)
QUALIFY ts < previous_ts
