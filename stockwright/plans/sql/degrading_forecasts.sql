SELECT
    model_run_id, sku_id, warehouse_id, max(forecast_date) AS last_observed_date,
    count(*) AS observation_count, avg(ape) AS mape
FROM {forecast_errors}
GROUP BY ALL
HAVING mape > 0.30 AND last_observed_date > (SELECT max(demand_date) - 7 FROM fact_demand_daily)
