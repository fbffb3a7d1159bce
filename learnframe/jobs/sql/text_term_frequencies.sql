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
)
SELECT row_id, term, term_index, tf FROM counts JOIN vocabulary USING (term)
