SELECT
    sku_id, warehouse_id, candidate, point AS reorder_point,
    if(abs(holding) < 1e-6, 0, holding) AS expected_holding_cost,
    if(abs(stockout) < 1e-6, 0, stockout) AS expected_stockout_cost,
    if(abs(total) < 1e-6, 0, total) AS expected_total_cost
FROM {point_costs}
WHERE candidate >= 0
