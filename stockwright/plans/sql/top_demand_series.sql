SELECT row_number() OVER (ORDER BY recent_units DESC, sku_id, warehouse_id)::INT AS list_position, *
FROM (
    SELECT sku_id, warehouse_id, sum(coalesce(units_demanded, 0))::BIGINT AS recent_units
    FROM fact_demand_daily
    WHERE demand_date >= (SELECT max(demand_date) - 90 FROM fact_demand_daily)
    GROUP BY ALL
)
QUALIFY list_position <= 50
