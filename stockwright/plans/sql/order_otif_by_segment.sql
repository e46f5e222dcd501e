WITH orders AS (
    SELECT
        order_id, customer_segment, date_trunc('month', order_date)::DATE AS order_month,
        units_ordered, count(shipment_id) AS parts, ifnull(sum(units_shipped), 0) AS shipped,
        sum(units_shipped) FILTER (delivered_date::DATE <= promised_date::DATE) AS punctual
    FROM fact_orders LEFT JOIN fact_shipments USING (order_id)
    WHERE units_ordered > 0
    GROUP BY ALL
)
SELECT
    customer_segment, order_month, count(*) AS order_count,
    count(*) FILTER (parts = 0) AS unshipped_orders,
    count(*) FILTER (parts > 1) AS split_orders,
    count(*) FILTER (punctual >= units_ordered) AS otif_orders,
    otif_orders / order_count AS otif_rate,
    sum(least(greatest(shipped, 0), units_ordered)) / sum(units_ordered) AS fill_rate
FROM orders
GROUP BY customer_segment, order_month
