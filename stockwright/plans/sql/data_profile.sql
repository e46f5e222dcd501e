SELECT measure_name, measured, (measured > above AND measured < below) IS TRUE AS passed
FROM (
    SELECT
        'delivered_after_shipped', avg(if(delivered_date >= shipped_date, 1, 0)),
        0.99, 'inf'::DOUBLE
    FROM {stage_shipments}
    UNION ALL
    SELECT 'late_shipments', avg(if(delivered_date > promised_date, 1, 0)), 0.05, 'inf'::DOUBLE
    FROM {stage_shipments}
    UNION ALL
    SELECT
        'partial_orders', avg(if(units_fulfilled BETWEEN 1 AND units_ordered - 1, 1, 0)), 0.05, 0.5
    FROM fact_orders
    UNION ALL
    SELECT 'demand_span_days', max(demand_date) - min(demand_date), 699, 'inf'::DOUBLE
    FROM fact_demand_daily
) measures(measure_name, measured, above, below)
