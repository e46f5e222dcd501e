SELECT
    abc_class, if(days_of_supply_30d < 0, 0, floor(days_of_supply_30d / 20) + 1)::INT AS bin,
    count(*) AS pair_count
FROM {inventory_health}
WHERE abc_class IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
