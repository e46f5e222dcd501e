SELECT
    po_id, po_date::DATE AS po_date, vendor_id, sku_id, warehouse_id, units_ordered,
    due AS expected_arrival_date, came AS actual_arrival_date,
    (came - due)::INT AS arrival_offset_days,
    if(came <= due, 'on_time', 'late') AS arrival_status,
    unit_cost_at_po
FROM (
    SELECT *, expected_arrival_date::DATE AS due, actual_arrival_date::DATE AS came
    FROM fact_purchase_orders
)
