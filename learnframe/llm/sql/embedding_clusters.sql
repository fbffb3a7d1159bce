WITH RECURSIVE points AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS (
    SELECT vec_id, unnest(range(64)) AS dimension, unnest(point) AS x FROM points
), drawn AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster
    FROM points
    QUALIFY cluster < 8
), centroids(moves, cluster, dimension, c) AS (
    SELECT 0, cluster, dimension, x FROM drawn JOIN components USING (vec_id)
    UNION ALL
    (
        WITH distances AS (
            SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
            FROM components JOIN centroids USING (dimension)
            GROUP BY ALL
        ), nearest AS (
            SELECT vec_id, arg_min(cluster, (distance, cluster)) AS cluster
            FROM distances
            GROUP BY vec_id
        ), means AS (
            SELECT cluster, dimension, sum(x) // count(*) - (sum(x) % count(*) < 0)::INT AS mean
            FROM nearest JOIN components USING (vec_id)
            GROUP BY cluster, dimension
        )
        SELECT moves + 1, cluster, dimension, coalesce(mean, c)::BIGINT
        FROM centroids LEFT JOIN means USING (cluster, dimension)
        WHERE moves < 10
    )
), assigned AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance,
        sha256(string_agg(c, ',' ORDER BY dimension)) AS centroid_sha256
    FROM components JOIN centroids USING (dimension)
    WHERE moves = 10
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    centroid_sha256
FROM assigned
