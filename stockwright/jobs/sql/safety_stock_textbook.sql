SELECT
    sku_id, warehouse_id, service_level, z_score,
    z_score * sqrt(abs(lead_days)) * deviation AS safety_stock,
    sold_30 / 30 * lead_days + safety_stock AS reorder_point
FROM {stocked_pairs} JOIN {service_factors} ON service_level = ifnull(target_service_level, 0.95)
WHERE sold_30 >= 0 AND lead_days >= 0
