WITH losses AS (
    SELECT
        s.sku_id, s.warehouse_id, opened_on, closed_on,
        ifnull(sum(units_demanded), 0)::BIGINT AS units_demanded
    FROM {stream_stockout_alerts} s
    LEFT JOIN fact_demand_daily d
        ON d.sku_id = s.sku_id AND d.warehouse_id = s.warehouse_id
        AND demand_date >= opened_on AND demand_date < ifnull(closed_on, DATE 'infinity')
    GROUP BY ALL
)
SELECT losses.*, units_demanded * selling_price AS revenue_at_risk_usd
FROM losses LEFT JOIN dim_skus USING (sku_id)
