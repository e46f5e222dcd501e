SELECT * FROM fact_demand_daily
