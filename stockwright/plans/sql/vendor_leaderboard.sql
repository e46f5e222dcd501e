SELECT
    rank, vendor_id, s.vendor_name, country, s.contract_lead_time_days, s.actual_lead_time_avg,
    s.actual_lead_time_std, s.late_arrival_rate, s.defect_rate, s.composite_score,
    total_po_cost_365d, defect_cost_impact_usd
FROM {score_vendors} s JOIN {vendor_scorecard} USING (vendor_id)
