SELECT
    ship_month, count(*) AS shipment_count,
    count(*) FILTER (otif_status = 'on_time_in_full') AS otif_count,
    otif_count / shipment_count AS otif_rate
FROM {shipment_otif_lines}
WHERE ship_month IS NOT NULL
GROUP BY ship_month
ORDER BY ship_month DESC
LIMIT 12
