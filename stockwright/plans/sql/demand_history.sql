SELECT
    sku_id, warehouse_id, max_demand_date,
    coalesce(sum(units_demanded) FILTER (age < 30), 0)::BIGINT AS units_30d,
    coalesce(sum(units_demanded) FILTER (age < 90), 0)::BIGINT AS units_90d,
    coalesce(sum(units_demanded) FILTER (age < 365), 0)::BIGINT AS units_365d,
    units_30d / 30 AS avg_daily_demand_30d,
    units_90d / 90 AS avg_daily_demand_90d,
    units_365d / 365 AS avg_daily_demand_365d,
    coalesce(stddev_samp(units_demanded) FILTER (age < 90), 0) AS units_std_90d
FROM (
    SELECT *, max(demand_date) OVER () AS max_demand_date, max_demand_date - demand_date AS age
    FROM fact_demand_daily
)
GROUP BY sku_id, warehouse_id, max_demand_date
