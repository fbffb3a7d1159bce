WITH requests AS MATERIALIZED (SELECT row_number() OVER () AS serial, * FROM score_rows),
numbers AS (
    SELECT serial, unnest(['x1', 'x2', 'x3', 'x4', 'visits', 'flag']) AS field_name,
        unnest([x1, x2, x3, x4, visits, flag::INT]) AS x
    FROM requests
),
gaps AS (
    SELECT serial, cluster_no, cluster_share, spread, (x - center) / spread AS z
    FROM numbers JOIN cluster_centers USING (field_name) JOIN saved_models USING (model_name)
    WHERE model_name = 'segments_fine' AND isfinite(x)
        AND field_name NOT IN regexp_split_to_array(trim(coalesce(ignored_fields, '')), ' *, *')
),
distances AS (SELECT serial, cluster_no, sum(z * z) AS distance FROM gaps GROUP BY ALL)
SELECT request_id, first(cluster_no ORDER BY distance, cluster_no) AS cluster_predicted
FROM requests LEFT JOIN distances USING (serial)
GROUP BY serial, request_id
