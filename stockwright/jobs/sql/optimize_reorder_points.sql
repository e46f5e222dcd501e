SELECT DISTINCT ON (sku_id, warehouse_id)
    sku_id, warehouse_id, point AS reorder_point_optimized, reorder_point_textbook,
    if(abs(holding) < 1e-6, 0, holding) AS expected_holding_cost,
    if(abs(stockout) < 1e-6, 0, stockout) AS expected_stockout_cost,
    if(abs(total) < 1e-6, 0, total) AS expected_total_cost,
    if(abs(saving) < 1e-6, 0, saving) AS cost_savings_vs_textbook
FROM (
    SELECT
        *, min(total) FILTER (candidate >= 0) OVER pair AS cheapest,
        min(point) FILTER (candidate < 0) OVER pair AS reorder_point_textbook,
        min(total) FILTER (candidate < 0) OVER pair - total AS saving
    FROM {point_costs}
    WINDOW pair AS (PARTITION BY sku_id, warehouse_id)
)
WHERE candidate >= 0 AND total <= cheapest + 1e-6
ORDER BY candidate
