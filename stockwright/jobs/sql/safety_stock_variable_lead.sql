SELECT
    sku_id, warehouse_id, service_level, z_score, std_lead_time_days,
    z_score * sqrt(abs(variance)) AS safety_stock,
    sold_30 / 30 * lead_days + safety_stock AS reorder_point
FROM (
    SELECT
        *, ifnull(lead_time_variance_days, 0) AS std_lead_time_days,
        lead_days * deviation ^ 2 + (sold_30 / 30) ^ 2 * std_lead_time_days ^ 2 AS variance
    FROM {stocked_pairs}
)
JOIN {service_factors} ON service_level = ifnull(target_service_level, 0.95)
WHERE std_lead_time_days >= 0 AND variance >= 0
