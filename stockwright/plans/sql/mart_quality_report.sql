WITH counted AS (
    SELECT
        'inventory_health' AS mart_name,
        count(*) - count(COLUMNS('^(.*_id|stockout_risk_score|days_of_supply_30d)$')) "\1 not_null",
        count(*) FILTER (available_units != on_hand_units - reserved_units)
            AS "available_units consistent"
    FROM {inventory_health}
    UNION ALL BY NAME
    SELECT
        'otif_summary' AS mart_name,
        count(*) - count(COLUMNS('^(.*_id|ship_month|otif_rate|shipment_count)$')) "\1 not_null",
        count(*) FILTER (otif_rate < 0 OR otif_rate > 1) AS "otif_rate in_range"
    FROM {otif_summary}
    UNION ALL BY NAME
    SELECT
        'vendor_scorecard' AS mart_name,
        count(*) - count(COLUMNS('^(vendor_id|composite_score)$')) "\1 not_null",
        ifnull(len([n FOR n IN map_values(histogram(vendor_id)) IF n > 1]), 0) "vendor_id unique",
        count(*) FILTER (composite_score < 0 OR composite_score > 100) "composite_score in_range"
    FROM {vendor_scorecard}
    UNION ALL BY NAME
    SELECT
        'warehouse_performance' AS mart_name,
        count(*) - count(warehouse_id) AS "warehouse_id not_null",
        ifnull(len([n FOR n IN map_values(histogram(warehouse_id)) IF n > 1]), 0)
            AS "warehouse_id unique"
    FROM {warehouse_performance}
    UNION ALL BY NAME
    SELECT
        'forecast_accuracy' AS mart_name,
        count(*) - count(COLUMNS('^(sku_id|warehouse_id)$')) "\1 not_null"
    FROM {forecast_accuracy}
    UNION ALL BY NAME
    SELECT
        'reorder_recommendations' AS mart_name,
        count(*) - count(COLUMNS('^(sku_id|warehouse_id|needs_reorder)$')) "\1 not_null"
    FROM {reorder_recommendations}
)
SELECT
    mart_name, split(name, ' ')[1] AS column_name, split(name, ' ')[2] AS check_name,
    value AS failure_count, value = 0 AS passed
FROM (UNPIVOT counted ON * EXCLUDE (mart_name))
