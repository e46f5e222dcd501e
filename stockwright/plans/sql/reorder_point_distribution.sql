SELECT
    abc_class, method, count(*) AS pair_count, min(reorder_point) AS min_point,
    quantile_cont(reorder_point, 0.25) AS q1, median(reorder_point) AS median,
    quantile_cont(reorder_point, 0.75) AS q3, max(reorder_point) AS max_point
FROM {reorder_points_long}
GROUP BY ALL
