SELECT vendor_id, ifnull(sum(units_ordered * unit_cost_at_po), 0) AS total_po_cost_365d
FROM {recent_purchase_orders}
GROUP BY ALL
