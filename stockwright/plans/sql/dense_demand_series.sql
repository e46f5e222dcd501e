WITH spans AS (
    SELECT
        sku_id, warehouse_id, min(demand_date) AS first_day,
        (SELECT max(demand_date) FROM fact_demand_daily) - min(demand_date) + 1 AS length
    FROM fact_demand_daily
    GROUP BY sku_id, warehouse_id
), calendar AS (
    SELECT *, first_day + n::INT AS demand_date
    FROM (SELECT *, unnest(range(length)) AS n FROM spans)
)
SELECT
    sku_id, warehouse_id, demand_date AS ds, coalesce(units_demanded, 0) AS y,
    if(length < 60, 'too_short', if(length - n <= 30, 'holdout', 'train')) AS segment
FROM calendar
LEFT JOIN {daily_demand} USING (sku_id, warehouse_id, demand_date)
