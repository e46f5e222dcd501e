WITH counts AS (
    SELECT
        *, lead(snapshot_date) OVER pair AS next_count,
        count(*) FILTER (on_hand_units > 0) OVER pair AS counts_with_stock
    FROM (SELECT DISTINCT * FROM fact_inventory_snapshot WHERE on_hand_units IS NOT NULL)
    WINDOW pair AS (PARTITION BY sku_id, warehouse_id ORDER BY snapshot_date)
)
SELECT
    sku_id, warehouse_id, min(snapshot_date) AS opened_on,
    last(next_count ORDER BY snapshot_date) AS closed_on, count(*) AS snapshot_count
FROM counts
WHERE on_hand_units <= 0
GROUP BY sku_id, warehouse_id, counts_with_stock
