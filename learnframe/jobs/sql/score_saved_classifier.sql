WITH requests AS (
    SELECT row_number() OVER () AS serial, request_id,
        MAP {'x1': x1, 'x2': x2, 'x3': x3, 'x4': x4, 'visits': visits, 'flag': flag::INT} AS numbers,
        MAP {'channel': channel, 'sku': sku, 'stratum': stratum} AS texts
    FROM score_rows
),
scores AS (
    SELECT serial, request_id, outcome, sum(CASE
        WHEN field_name IS NULL OR texts[field_name] = field_value THEN weight
        WHEN field_value IS NULL AND isfinite(numbers[field_name])
            THEN weight * (numbers[field_name] - center)
        ELSE 0 END) AS score
    FROM (SELECT *, 'grade_default' AS model_name FROM requests) JOIN model_weights USING (model_name)
    GROUP BY ALL
),
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY serial)) AS odds FROM scores),
shares AS (SELECT *, odds / sum(odds) OVER (PARTITION BY serial) AS p FROM odds)
SELECT request_id,
    first(outcome ORDER BY p DESC, list_position(['low', 'mid', 'high'], outcome)) AS grade_predicted,
    sum(if(outcome = 'low', p, 0)) AS grade_low_predicted_prob,
    sum(if(outcome = 'mid', p, 0)) AS grade_mid_predicted_prob,
    sum(if(outcome = 'high', p, 0)) AS grade_high_predicted_prob,
    max(p) AS grade_max_prob
FROM shares
GROUP BY serial, request_id
