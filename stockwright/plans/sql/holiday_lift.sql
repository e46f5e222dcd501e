SELECT
    count(mean) FILTER (is_peak) AS holiday_days, avg(mean) FILTER (is_peak) AS holiday_mean,
    avg(mean) AS overall_mean, holiday_mean / nullif(overall_mean, 0) AS lift,
    (lift > 1.2) IS TRUE AS passed
FROM (
    SELECT
        demand_date IN ('2024-09-30', '2024-11-29', '2025-09-30', '2025-11-28') AS is_peak,
        avg(units_demanded) AS mean
    FROM fact_demand_daily
    GROUP BY demand_date
)
