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
    FROM (SELECT *, 'amount_default' AS model_name FROM requests) JOIN model_weights USING (model_name)
    GROUP BY ALL
)
SELECT request_id, score AS amount_predicted FROM scores WHERE outcome = 'amount'
