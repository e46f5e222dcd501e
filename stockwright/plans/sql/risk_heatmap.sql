SELECT region, abc_class, count(*) AS pair_count, avg(stockout_risk_score) AS mean_risk
FROM {inventory_health}
WHERE abc_class IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
