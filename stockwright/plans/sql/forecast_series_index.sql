SELECT sku_id, warehouse_id, sku_id || ' @ ' || warehouse_id AS label, count(*) AS n
FROM {stage_forecast}
GROUP BY ALL
