SELECT * FROM dim_warehouses
