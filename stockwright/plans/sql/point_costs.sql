-- The costs of each pair's 25 candidate points, and of its textbook point as candidate -1.
-- No point lies below the 90% level, where Laplace's continued fraction gives the normal tail.
WITH terms AS (
    SELECT
        *, avg_daily_demand * lead_time_days AS m,
        std_daily_demand * sqrt(abs(lead_time_days)) AS s, greatest(s, 1e-9) AS v,
        m + z_score * v AS lo, greatest(lo + 1, capacity_units / 2) AS hi
    FROM {optimizer_inputs} JOIN {service_factors} ON service_level = target_service_level
    WHERE avg_daily_demand > 0 AND lead_time_days >= 0 AND holding_cost_per_unit_per_day IS NOT NULL
), points AS (
    SELECT
        *, if(candidate < 0, m + 2.3263478740408408 * s, lo + candidate * (hi - lo) / 24) AS point,
        greatest((point - m) / v, 0) AS z, exp(-z * z / 2) / sqrt(2 * pi()) AS density,
        list_reduce(range(400, 0, -1)::DOUBLE[], lambda rest, k: z + k / rest) AS fraction
    FROM (SELECT *, unnest(range(-1, 25))::INT AS candidate FROM terms)
)
SELECT
    sku_id, warehouse_id, candidate, point,
    greatest(point - m, 0) * holding_cost_per_unit_per_day * lead_time_days AS holding,
    stockout_penalty_per_unit * v * density * (1 - z / fraction) AS stockout,
    holding + stockout AS total
FROM points
