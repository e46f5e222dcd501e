SELECT
    vendor_id, contract_lead_time_days, lead_time_variance_days, defect_rate,
    count(po_id) AS po_count_365d,
    avg(took) AS actual_lead_time_avg, stddev(took) AS actual_lead_time_std,
    avg(arrival_offset_days) AS arrival_offset_avg,
    stddev(arrival_offset_days) AS arrival_offset_std,
    count(*) FILTER (arrival_status = 'late') AS late_arrivals_count,
    late_arrivals_count / greatest(po_count_365d, 1) AS late_arrival_rate,
    ifnull(sum(units_ordered), 0)::BIGINT AS units_ordered_365d
FROM dim_vendors LEFT JOIN {recent_purchase_orders} USING (vendor_id)
GROUP BY vendor_id, contract_lead_time_days, lead_time_variance_days, defect_rate
