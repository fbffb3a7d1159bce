WITH training AS (SELECT sku, amount FROM train_rows WHERE isfinite(amount)),
per_sku AS (SELECT sku, avg(amount) AS mean FROM training WHERE sku <> '' GROUP BY sku),
tested AS (
    SELECT amount, overall, coalesce(mean, overall) AS guess
    FROM (SELECT *, (SELECT avg(amount) FROM training) AS overall FROM test_rows)
    LEFT JOIN per_sku USING (sku)
    WHERE isfinite(amount)
)
SELECT 'group_mean' AS scheme_name, count(*) AS total,
    avg(abs(guess - amount)) AS mae, sqrt(avg((guess - amount) ** 2)) AS rmse,
    nullif(corr(guess, amount), 'NaN') AS correlation,
    100 * mae / nullif(avg(abs(overall - amount)), 0) AS rae,
    100 * rmse / nullif(sqrt(avg((overall - amount) ** 2)), 0) AS rrse
FROM tested
