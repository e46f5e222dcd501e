WITH late AS (
    SELECT * FROM {stage_purchase_orders} WHERE arrival_offset_days > 0 AND vendor_id IS NOT NULL
), hit AS (
    SELECT DISTINCT vendor_id, order_id, o.units_ordered - units_fulfilled AS lacking
    FROM late JOIN {stage_orders} o USING (sku_id, warehouse_id)
    WHERE lacking > 0 AND order_date >= expected_arrival_date AND order_date < actual_arrival_date
)
SELECT
    vendor_id, late_po_count, count(order_id) AS affected_orders,
    ifnull(sum(lacking), 0)::BIGINT AS units_short
FROM (SELECT vendor_id, count(*) AS late_po_count FROM late GROUP BY ALL)
LEFT JOIN hit USING (vendor_id)
GROUP BY ALL
