WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic,
        concat(
            CASE WHEN len(words) < 50 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) THEN 'C' END,
            CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
        ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), kinds AS (
    SELECT part, good, toxic, failed, count(*) AS n FROM judged GROUP BY ALL
), orders AS (
    WITH RECURSIVE grown(filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter
        FROM grown, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
        WHERE NOT contains(filter_order, letter)
    )
    SELECT filter_order, step, filter_order[step] AS filter_name
    FROM grown, unnest([1, 2, 3, 4, 5]) AS steps(step)
    WHERE length(filter_order) = 5
), fates AS (
    SELECT *, coalesce(
        list_min([strpos(filter_order, letter) FOR letter IN regexp_extract_all(failed, '.')]), 6
    ) AS removed_at
    FROM kinds, orders
), counted AS (
    SELECT part, filter_order, step, filter_name,
        sum(if(removed_at > step, n, 0))::BIGINT AS kept,
        sum(if(removed_at = step, n, 0))::BIGINT AS removed,
        sum(if(removed_at < step AND contains(failed, filter_name), n, 0))::BIGINT AS redundant,
        sum(if(failed = filter_name, n, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley FROM counted
