SELECT
    warehouse_id, snapshot_date, sum(c.on_hand_units)::BIGINT AS on_hand_units, capacity_units,
    sum(c.on_hand_units)::BIGINT - capacity_units AS excess_units
FROM (SELECT DISTINCT * FROM fact_inventory_snapshot) c JOIN dim_warehouses USING (warehouse_id)
GROUP BY warehouse_id, snapshot_date, capacity_units
HAVING excess_units > 0
