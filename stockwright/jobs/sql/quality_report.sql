WITH nulls AS (
    SELECT
        'dim_skus' AS table_name,
        count(*) - count(COLUMNS('_id$|^category|^unit_cost|selling_price|abc_class'))
    FROM dim_skus
    UNION ALL BY NAME
    SELECT 'dim_vendors' AS table_name, count(*) - count(COLUMNS('_id$|contract_lead|defect_rate'))
    FROM dim_vendors
    UNION ALL BY NAME
    SELECT 'dim_warehouses' AS table_name, count(*) - count(COLUMNS('_id$|region|capacity_units'))
    FROM dim_warehouses
    UNION ALL BY NAME
    SELECT 'fact_demand_daily' AS table_name, count(*) - count(COLUMNS(*)) FROM fact_demand_daily
    UNION ALL BY NAME
    SELECT 'fact_orders' AS table_name, count(*) - count(COLUMNS('_id$|units_ordered'))
    FROM fact_orders
    UNION ALL BY NAME
    SELECT 'fact_inventory_snapshot' AS table_name, count(*) - count(COLUMNS('_id$|snapshot_date'))
    FROM fact_inventory_snapshot
    UNION ALL BY NAME
    SELECT 'fact_purchase_orders' AS table_name, count(*) - count(COLUMNS('po_id|vendor|expected'))
    FROM fact_purchase_orders
    UNION ALL BY NAME
    SELECT 'fact_shipments' AS table_name, count(*) - count(COLUMNS('shipment_id|order_id'))
    FROM fact_shipments
    UNION ALL BY NAME
    SELECT 'planner_forecasts' AS table_name, count(*) - count(COLUMNS('date|sku|warehouse|yhat$'))
    FROM planner_forecasts
    UNION ALL BY NAME
    SELECT 'stockout_cost_overrides' AS table_name, count(*) - count(COLUMNS(*))
    FROM stockout_cost_overrides
), ids(table_name, column_name, ids) AS (
    SELECT 'dim_skus', 'sku_id', histogram(sku_id) FROM dim_skus
    UNION ALL SELECT 'dim_vendors', 'vendor_id', histogram(vendor_id) FROM dim_vendors
    UNION ALL SELECT 'dim_warehouses', 'warehouse_id', histogram(warehouse_id) FROM dim_warehouses
    UNION ALL SELECT 'fact_orders', 'order_id', histogram(order_id) FROM fact_orders
    UNION ALL SELECT 'fact_purchase_orders', 'po_id', histogram(po_id) FROM fact_purchase_orders
    UNION ALL SELECT 'fact_shipments', 'shipment_id', histogram(shipment_id) FROM fact_shipments
    UNION ALL
    SELECT 'stockout_cost_overrides', 'sku_id', histogram(sku_id) FROM stockout_cost_overrides
), counted(table_name, column_name, check_name, failures) AS (
    SELECT table_name, name, 'not_null', value FROM (UNPIVOT nulls ON * EXCLUDE (table_name))
    UNION ALL
    SELECT table_name, column_name, 'unique', ifnull(len([n FOR n IN map_values(ids) IF n > 1]), 0)
    FROM ids
    UNION ALL
    SELECT 'dim_skus', 'abc_class', 'accepted_values', count(*)
    FROM dim_skus
    WHERE abc_class NOT IN ('A', 'B', 'C')
    UNION ALL
    SELECT 'fact_inventory_snapshot', 'on_hand_units', 'no_negative_inventory', count(*)
    FROM {stage_inventory}
    WHERE least(on_hand_units, reserved_units, available_units) < 0
    UNION ALL
    SELECT 'fact_purchase_orders', 'expected_arrival_date', 'arrival_after_order', count(*)
    FROM {stage_purchase_orders}
    WHERE expected_arrival_date <= po_date
)
SELECT * EXCLUDE (failures), failures::BIGINT AS failure_count, failures = 0 AS passed FROM counted
