SELECT sku_id, warehouse_id, demand_date, sum(units_demanded)::BIGINT AS units_demanded
FROM fact_demand_daily
GROUP BY ALL
