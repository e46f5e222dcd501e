SELECT
    sku_id, warehouse_id, sku_name, category, abc_class, count(*) AS observation_count,
    mean(ape) AS mape,
    if(sum(actual_units) = 0, NULL, sum(abs_error) / sum(actual_units)) AS wape,
    mean(bias) AS mean_bias,
    count(*) FILTER (forecast_units_lower <= actual_units AND actual_units <= forecast_units_upper)
        / count(*) AS coverage_95,
    max(model_run_id) AS latest_model_run_id
FROM {forecast_errors} LEFT JOIN dim_skus USING (sku_id)
GROUP BY ALL
