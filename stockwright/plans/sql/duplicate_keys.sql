SELECT
    table_name, fact_date, sku_id, warehouse_id, count(*) AS row_count,
    count(DISTINCT content) AS distinct_rows
FROM (
    SELECT 'fact_demand_daily', demand_date, sku_id, warehouse_id, d::VARCHAR
    FROM fact_demand_daily d
    UNION ALL
    SELECT 'fact_inventory_snapshot', snapshot_date, sku_id, warehouse_id, i::VARCHAR
    FROM fact_inventory_snapshot i
) facts(table_name, fact_date, sku_id, warehouse_id, content)
GROUP BY ALL
HAVING row_count > 1
