SELECT
    abc_class, count(*) AS pair_count, ifnull(sum(on_hand_value_usd), 0) AS on_hand_value,
    avg(stockout_risk_score) AS stockout_risk
FROM {inventory_health}
WHERE abc_class IS NOT NULL
GROUP BY ALL
