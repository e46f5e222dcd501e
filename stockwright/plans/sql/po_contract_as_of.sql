SELECT
    po_id, p.vendor_id, po_date, (actual_arrival_date - po_date)::INT AS actual_lead_time_days,
    valid_from, contract_lead_time_days, lead_time_variance_days, payment_terms_days, defect_rate
FROM {stage_purchase_orders} p
LEFT JOIN {vendor_contract_history} h
    ON h.vendor_id = p.vendor_id
    AND po_date >= valid_from AND po_date < ifnull(valid_to, 'infinity')
