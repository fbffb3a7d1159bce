-- Values are measured from their stratum's mean, which keeps the running sums precise. Each row's
-- normal equations are then solved by eliminating one of the five inputs after another.
WITH RECURSIVE cases AS (
    SELECT origin, row_id, stratum,
        row_number() OVER (ORDER BY origin = 'test', row_id) AS turn,
        [CASE WHEN isfinite(v) THEN v END FOR v IN [x1, x2, x3, x4, x5, amount]] AS vals,
        list_count(vals) = 6 AS learned
    FROM (
        SELECT 'train' AS origin, * FROM train_rows
        UNION ALL BY NAME
        SELECT 'test' AS origin, * FROM test_rows
    )
    WHERE stratum != ''
), entries AS (
    SELECT stratum, turn, learned, i, avg(vals[i]) OVER (PARTITION BY stratum, i) AS centre,
        vals[i] - centre AS v
    FROM cases, range(1, 7) AS places(i)
), moments AS (
    SELECT turn, a.i AS i, b.i AS j, a.centre, a.v,
        count(*) FILTER (a.learned) OVER earlier AS n,
        avg(a.v) FILTER (a.learned) OVER earlier AS mean,
        n * covar_pop(a.v, b.v) FILTER (a.learned) OVER earlier AS scatter
    FROM entries AS a JOIN entries AS b USING (stratum, turn)
    WINDOW earlier AS (
        PARTITION BY stratum, a.i, b.i ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), eliminated(done, turn, m) AS (
    SELECT 0, turn, list(line ORDER BY i)
    FROM (SELECT turn, i, list(scatter + (i = j)::INT ORDER BY j) AS line FROM moments GROUP BY ALL)
    WHERE i <= 5
    GROUP BY turn
    UNION ALL
    SELECT k, turn, [
        [if(i = k, m[k][j] / m[k][k], m[i][j] - m[i][k] * m[k][j] / m[k][k]) FOR j IN range(1, 7)]
        FOR i IN range(1, 6)
    ]
    FROM (SELECT *, done + 1 AS k FROM eliminated WHERE done < 5)
)
SELECT origin, row_id, stratum, n AS trained_rows,
    sum(if(i = 6, centre + mean, coalesce(v - mean, 0) * m[i][6])) AS amount_predicted
FROM cases JOIN moments USING (turn) JOIN eliminated USING (turn)
WHERE done = 5 AND j = 1
GROUP BY ALL
