SELECT
    date_trunc('month', order_date)::DATE AS order_month, category, count(*) AS order_count,
    count(*) FILTER (priced) AS priced_orders,
    sum(if(priced, units_fulfilled * selling_price, 0)) AS revenue_usd,
    sum(if(priced, units_fulfilled * unit_cost, 0)) AS cost_usd,
    revenue_usd - cost_usd AS margin_usd
FROM (
    SELECT *, units_fulfilled + unit_cost + selling_price IS NOT NULL AS priced
    FROM fact_orders o
    LEFT JOIN {sku_pricing_history} h
        ON h.sku_id = o.sku_id
        AND order_date >= valid_from AND order_date < ifnull(valid_to, 'infinity')
    WHERE order_date IS NOT NULL
)
GROUP BY order_month, category
