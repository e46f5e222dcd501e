SELECT
    sku_id, warehouse_id, demand_date - (isodow(demand_date) - 1)::INT AS week_start,
    count(*) AS posting_count, sum(ifnull(units_demanded, 0))::BIGINT AS units
FROM fact_demand_daily
GROUP BY ALL
