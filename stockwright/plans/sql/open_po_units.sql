SELECT sku_id, warehouse_id, coalesce(sum(units_ordered), 0)::BIGINT AS open_po_units
FROM fact_purchase_orders
WHERE actual_arrival_date >= TIMESTAMP '2025-12-31'
GROUP BY ALL
