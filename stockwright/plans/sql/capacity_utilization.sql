WITH sites AS (
    SELECT warehouse_id, region, capacity_units, ifnull(sum(on_hand_units), 0)::BIGINT AS held
    FROM dim_warehouses LEFT JOIN {inventory_position} USING (warehouse_id)
    GROUP BY ALL
)
SELECT
    * RENAME (held AS on_hand_units),
    if(capacity_units > 0, held / capacity_units, NULL) AS utilization,
    (
        SELECT sum(held) / sum(capacity_units)
        FROM sites peer
        WHERE peer.region = sites.region AND capacity_units > 0
    ) AS region_utilization
FROM sites
