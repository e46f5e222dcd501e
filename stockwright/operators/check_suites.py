"""Data quality check suites for the source, staging and mart tables."""

from stockwright.operators.checks import (
    Check,
    accepted_values,
    in_range,
    not_null,
    primary_key_checks,
)
from stockwright.sources.schemas import ERP_TABLES, SKU_WAREHOUSE_KEY

_ABC_CLASS_CHECK = accepted_values("abc_class", "A", "B", "C")
_EARLY_ARRIVAL_CONDITION = "date(expected_arrival_date) <= date(po_date)"

# Row-level validation rules for the raw fact tables. Rows that violate a rule can be quarantined.
ROW_RULES = {
    "fact_demand_daily": [
        Check("negative_demand", "units_demanded", "units_demanded < 0"),
        Check("missing_demand", "units_demanded", "units_demanded IS NULL"),
    ],
    "fact_orders": [
        Check("ordered_not_positive", "units_ordered", "units_ordered <= 0"),
        Check("negative_fulfilled", "units_fulfilled", "units_fulfilled < 0"),
        Check("over_fulfilled", "units_fulfilled", "units_fulfilled > units_ordered"),
    ],
    "fact_inventory_snapshot": [
        Check("negative_on_hand", "on_hand_units", "on_hand_units < 0"),
        Check("negative_reserved", "reserved_units", "reserved_units < 0"),
        Check("over_reserved", "reserved_units", "reserved_units > on_hand_units"),
    ],
    "fact_purchase_orders": [
        Check("ordered_not_positive", "units_ordered", "units_ordered <= 0"),
        Check(
            "arrival_not_after_order", "expected_arrival_date", _EARLY_ARRIVAL_CONDITION
        ),
    ],
}

_INVALID_STOCK_CONDITION = " OR ".join(
    rule.fails_when for rule in ROW_RULES["fact_inventory_snapshot"]
)

SOURCE_CHECKS = {
    "dim_skus": [
        *primary_key_checks("sku_id"),
        *not_null(
            "category", "unit_cost", "selling_price", "abc_class", "primary_vendor_id"
        ),
        _ABC_CLASS_CHECK,
    ],
    "dim_vendors": [
        *primary_key_checks("vendor_id"),
        *not_null("contract_lead_time_days", "defect_rate"),
    ],
    "dim_warehouses": [
        *primary_key_checks("warehouse_id"),
        *not_null("region", "capacity_units"),
    ],
    "fact_demand_daily": not_null("demand_date", *SKU_WAREHOUSE_KEY, "units_demanded"),
    "fact_inventory_snapshot": [
        *not_null("snapshot_date", *SKU_WAREHOUSE_KEY),
        Check("no_negative_inventory", "on_hand_units", _INVALID_STOCK_CONDITION),
    ],
    "fact_orders": [
        *primary_key_checks("order_id"),
        *not_null(*SKU_WAREHOUSE_KEY, "units_ordered"),
    ],
    "fact_shipments": [*primary_key_checks("shipment_id"), *not_null("order_id")],
    "fact_purchase_orders": [
        *primary_key_checks("po_id"),
        *not_null("vendor_id", "expected_arrival_date"),
        Check("arrival_after_order", "expected_arrival_date", _EARLY_ARRIVAL_CONDITION),
    ],
    "planner_forecasts": not_null("forecast_date", *SKU_WAREHOUSE_KEY, "yhat"),
    "stockout_cost_overrides": [
        *primary_key_checks("sku_id"),
        *not_null("stockout_penalty_per_unit"),
    ],
    "service_level_targets": [
        *primary_key_checks("abc_class"),
        *not_null("target_service_level", "stockout_penalty_per_unit"),
        _ABC_CLASS_CHECK,
    ],
}

# Input tables covered by the data quality report.
CHECKED_INPUTS = [*ERP_TABLES, "planner_forecasts", "stockout_cost_overrides"]

# Checks on columns that are derived or renamed in the staging layer.
STAGING_CHECKS = {
    "stg_orders": [
        *not_null("fulfillment_status"),
        accepted_values("fulfillment_status", "complete", "partial", "unfilled"),
    ],
    "stg_purchase_orders": [
        *not_null("arrival_status"),
        accepted_values("arrival_status", "on_time", "late"),
    ],
    "stg_demand_forecast": not_null(
        "forecast_date", *SKU_WAREHOUSE_KEY, "forecast_units"
    ),
}

MART_CHECKS = {
    "inventory_health": [
        *not_null(*SKU_WAREHOUSE_KEY, "stockout_risk_score", "days_of_supply_30d"),
        Check(
            "consistent",
            "available_units",
            "available_units != on_hand_units - reserved_units",
        ),
    ],
    "otif_summary": [
        *not_null("warehouse_id", "ship_month", "otif_rate", "shipment_count"),
        in_range("otif_rate", 0, 1),
    ],
    "vendor_scorecard": [
        *primary_key_checks("vendor_id"),
        *not_null("composite_score"),
        in_range("composite_score", 0, 100),
    ],
    "warehouse_performance": primary_key_checks("warehouse_id"),
    "forecast_accuracy": not_null(*SKU_WAREHOUSE_KEY),
    "reorder_recommendations": not_null(*SKU_WAREHOUSE_KEY, "needs_reorder"),
}
