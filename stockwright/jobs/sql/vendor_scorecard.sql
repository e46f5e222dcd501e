SELECT
    vendor_id, vendor_name, country, contract_lead_time_days,
    actual_lead_time_avg, actual_lead_time_std,
    if(po_count_365d > 0, late, NULL) AS late_arrival_rate,
    defect_rate, spend AS total_po_cost_365d, spend * defect_rate AS defect_cost_impact_usd,
    least(overshoot_points + 30 * late + defect_points + spread_points, 100) AS composite_score
FROM (
    SELECT
        * RENAME (late_arrival_rate AS late),
        ifnull(total_po_cost_365d, 0) AS spend,
        nullif(contract_lead_time_days, 0) AS agreed,
        ifnull(30 * greatest((actual_lead_time_avg - agreed) / agreed, 0), 0) AS overshoot_points,
        if(defect_rate < 0.03, 1000 * defect_rate, 30) AS defect_points,
        if(agreed IS NULL, 10, least(100 * ifnull(actual_lead_time_std, 0) / agreed, 10))
            AS spread_points
    FROM {vendor_lead_times}
    JOIN (SELECT vendor_id, vendor_name, country FROM dim_vendors) USING (vendor_id)
    LEFT JOIN {vendor_spend} USING (vendor_id)
)
