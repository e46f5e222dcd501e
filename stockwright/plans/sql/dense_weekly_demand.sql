SELECT
    sku_id, warehouse_id, date_trunc('week', ds)::DATE AS week_start, count(*) AS days,
    sum(y)::BIGINT AS units
FROM {dense_demand_series}
GROUP BY ALL
