SELECT
    order_id, order_date AS order_at, order_date::DATE AS order_date, sku_id, warehouse_id,
    customer_segment, units_ordered, units_fulfilled,
    if(units_fulfilled = 0, 'unfilled', if(units_fulfilled < units_ordered, 'partial', 'complete'))
        AS fulfillment_status
FROM fact_orders
