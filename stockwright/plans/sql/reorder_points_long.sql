SELECT sku_id, warehouse_id, abc_class, method, reorder_point
FROM (
    UNPIVOT {replenishment_view}
    ON reorder_point_optimized, reorder_point_textbook INTO NAME method VALUE reorder_point
)
WHERE abc_class IS NOT NULL
