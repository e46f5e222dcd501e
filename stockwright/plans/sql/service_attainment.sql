SELECT
    *, if(abc_class = 'A', 0.95e0, 0.90) AS target_rate,
    otif_rate >= target_rate AS meets_otif, (fill_rate >= target_rate) IS TRUE AS meets_fill
FROM (
    SELECT
        abc_class, count(*) AS shipment_count,
        count(*) FILTER (otif_status = 'on_time_in_full') / count(*) AS otif_rate,
        if(sum(units_ordered) > 0, sum(units_shipped) / sum(units_ordered), NULL) AS fill_rate
    FROM {shipment_otif_lines} JOIN dim_skus USING (sku_id)
    WHERE abc_class IN ('A', 'B', 'C')
    GROUP BY ALL
)
