WITH counts AS (
    SELECT row_id, term, count(*) AS tf
    FROM (SELECT row_id, unnest(regexp_extract_all(lower(note), '[\p{L}\p{Nd}]+')) AS term
        FROM train_rows)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, count(*) AS df,
        (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_index
    FROM counts GROUP BY term QUALIFY term_index < 1000
),
weighted AS (
    SELECT row_id, term, ln(1 + count(*)) * ln((SELECT count(*) FROM train_rows) / df) AS raw
    FROM (SELECT row_id, unnest(regexp_extract_all(lower(note), '[\p{L}\p{Nd}]+')) AS term
        FROM test_rows)
    JOIN vocabulary USING (term)
    GROUP BY row_id, term, df
)
SELECT row_id, term,
    coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY row_id)), 0), 0) AS weight
FROM weighted
