SELECT table_name, row_key, list_aggregate(list_sort(rules), 'string_agg', ',') AS broken_rules
FROM (
    SELECT 'fact_demand_daily', concat_ws('|', demand_date, sku_id, warehouse_id), [
        if(units_demanded IS NULL, 'missing_demand', NULL),
        if(units_demanded < 0, 'negative_demand', NULL)
    ]
    FROM fact_demand_daily
    UNION ALL
    SELECT 'fact_orders', order_id, [
        if(units_ordered <= 0, 'ordered_not_positive', NULL),
        if(units_fulfilled < 0, 'negative_fulfilled', NULL),
        if(units_fulfilled > units_ordered, 'over_fulfilled', NULL)
    ]
    FROM fact_orders
    UNION ALL
    SELECT 'fact_inventory_snapshot', concat_ws('|', snapshot_date, sku_id, warehouse_id), [
        if(on_hand_units < 0, 'negative_on_hand', NULL),
        if(reserved_units < 0, 'negative_reserved', NULL),
        if(available_units < 0, 'over_reserved', NULL)
    ]
    FROM {stage_inventory}
    UNION ALL
    SELECT 'fact_purchase_orders', po_id, [
        if(units_ordered <= 0, 'ordered_not_positive', NULL),
        if(expected_arrival_date <= po_date, 'arrival_not_after_order', NULL)
    ]
    FROM {stage_purchase_orders}
) judged(table_name, row_key, rules)
WHERE list_count(rules) > 0
