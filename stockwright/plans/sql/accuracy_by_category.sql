SELECT category, avg(mape) AS mape, avg(wape) AS wape, count(DISTINCT sku_id) AS series_count
FROM {forecast_accuracy}
WHERE category IS NOT NULL
GROUP BY ALL
