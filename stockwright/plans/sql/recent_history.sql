SELECT *
FROM {daily_demand}
QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY demand_date DESC) <= 120
