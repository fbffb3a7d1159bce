WITH found AS (
    SELECT field_name, list(DISTINCT field_value ORDER BY field_value) AS seen
    FROM (
        UNPIVOT train_rows ON stratum, channel, sku, ticket, feed, note, grade
        INTO NAME field_name VALUE field_value
    )
    WHERE field_value <> '' GROUP BY field_name
),
fields AS (
    SELECT *,
        1 = row_number() OVER (PARTITION BY setup ORDER BY field_role NULLS LAST, field_no DESC)
            AS is_class,
        CASE WHEN model_type <> 'nominal' THEN NULL
            WHEN nominal_values <> '' THEN regexp_split_to_array(trim(nominal_values), ' *, *')
            ELSE coalesce(seen, []) END AS legal
    FROM field_specs LEFT JOIN found USING (field_name)
    WHERE field_role IS DISTINCT FROM 'stratum'
)
SELECT setup, field_name,
    (row_number() OVER (PARTITION BY setup ORDER BY is_class, field_no) - 1)::INT AS header_index,
    model_type, is_class, len(legal) AS domain_size, legal[1] AS first_value, legal[-1] AS last_value
FROM fields
