SELECT
    seasonality_flag, min(mean) AS min_weekday_mean, max(mean) AS max_weekday_mean,
    (max(mean) - min(mean)) / nullif(avg(mean), 0) AS swing
FROM (
    SELECT seasonality_flag, isodow(demand_date), avg(units_demanded) AS mean
    FROM fact_demand_daily JOIN dim_skus USING (sku_id)
    WHERE units_demanded IS NOT NULL AND seasonality_flag IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
