SELECT
    shipment_id, order_id, s.sku_id, s.warehouse_id,
    date_trunc('month', shipped_date)::DATE AS ship_month,
    units_shipped, ifnull(o.units_ordered, units_shipped) AS units_ordered,
    transit_days, delivery_offset_days,
    ifnull(
        ['on_time_in_full', 'late_only', 'short_only'][
            1 + (delivery_offset_days > 0)::INT
            + 2 * (units_shipped < ifnull(o.units_ordered, units_shipped))::INT
        ],
        'late_and_short'
    ) AS otif_status
FROM {stage_shipments} s LEFT JOIN fact_orders o USING (order_id)
