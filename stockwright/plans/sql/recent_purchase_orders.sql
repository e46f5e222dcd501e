SELECT *, actual_arrival_date - po_date AS took
FROM {stage_purchase_orders}
QUALIFY po_date > max(po_date) OVER () - 365
