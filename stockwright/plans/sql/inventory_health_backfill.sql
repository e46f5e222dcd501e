WITH counts AS (
    SELECT c.*, coalesce(sum(units_demanded), 0)::BIGINT AS units_30d
    FROM (
        SELECT DISTINCT snapshot_date, sku_id, warehouse_id, on_hand_units
        FROM fact_inventory_snapshot
    ) c
    LEFT JOIN fact_demand_daily d
        ON d.sku_id = c.sku_id AND d.warehouse_id = c.warehouse_id
        AND demand_date BETWEEN snapshot_date - 29 AND snapshot_date
    GROUP BY ALL
)
SELECT
    * EXCLUDE (cover),
    if(units_30d > 0 AND cover < 999, cover, 999) AS days_of_supply_30d,
    if(
        0 IN (units_30d, on_hand_units),
        1e0,
        if(cover < 7, 0.85, if(cover < 14, 0.55, if(cover < 30, 0.20, 0.05)))
    ) AS stockout_risk_score
FROM (SELECT *, 30 * on_hand_units / nullif(units_30d, 0) AS cover FROM counts)
