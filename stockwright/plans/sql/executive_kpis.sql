WITH health AS {inventory_health}, lines AS {shipment_otif_lines}
SELECT
    (SELECT ifnull(sum(on_hand_value_usd), 0) FROM health) AS inventory_value_usd,
    (SELECT ifnull(avg((otif_status = 'on_time_in_full')::INT), 0) FROM lines) AS otif_rate,
    (SELECT sum(units_shipped) / sum(units_ordered) FROM lines HAVING sum(units_ordered) > 0)
        AS fill_rate,
    (SELECT count(*) FROM health WHERE stockout_risk_score >= 0.85) AS imminent_stockouts,
    (SELECT count(*) FROM {reorder_recommendations} WHERE needs_reorder) AS pairs_needing_reorder,
    (SELECT ifnull(sum(on_hand_value_usd), 0) FROM health WHERE is_slow_moving)
        AS slow_moving_value_usd
