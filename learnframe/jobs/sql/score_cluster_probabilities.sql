WITH requests AS MATERIALIZED (SELECT row_number() OVER () AS serial, * FROM score_rows),
numbers AS (
    SELECT serial, unnest(['x1', 'x2', 'x3', 'x4', 'visits', 'flag']) AS field_name,
        unnest([x1, x2, x3, x4, visits, flag::INT]) AS x
    FROM requests
),
gaps AS (
    SELECT serial, cluster_no, cluster_share, spread, (x - center) / spread AS z
    FROM numbers JOIN cluster_centers USING (field_name) JOIN saved_models USING (model_name)
    WHERE model_name = 'segments' AND isfinite(x)
        AND field_name NOT IN regexp_split_to_array(trim(coalesce(ignored_fields, '')), ' *, *')
),
scores AS (
    SELECT serial, cluster_no, ln(cluster_share) - sum(z * z / 2 + ln(spread)) AS score
    FROM gaps GROUP BY serial, cluster_no, cluster_share
),
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY serial)) AS odds FROM scores),
shares AS (SELECT *, odds / sum(odds) OVER (PARTITION BY serial) AS p FROM odds)
SELECT request_id, first(cluster_no ORDER BY p DESC, cluster_no) AS cluster_predicted,
    sum(if(cluster_no = 0, p, 0)) AS cluster_0_predicted_prob,
    sum(if(cluster_no = 1, p, 0)) AS cluster_1_predicted_prob,
    sum(if(cluster_no = 2, p, 0)) AS cluster_2_predicted_prob,
    sum(if(cluster_no = 3, p, 0)) AS cluster_3_predicted_prob,
    coalesce(max(p), 0) AS cluster_max_prob
FROM requests LEFT JOIN shares USING (serial)
GROUP BY serial, request_id
