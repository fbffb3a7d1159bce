SELECT count(*) AS total, avg(abs(predicted_amount - amount)) AS mae,
    sqrt(avg((predicted_amount - amount) ** 2)) AS rmse,
    nullif(corr(predicted_amount, amount), 'NaN') AS correlation
FROM prediction_log
WHERE isfinite(amount) AND isfinite(predicted_amount)
