"""Lazily built DataFrames for the supply network in one directory of extracts."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.accuracy import forecast_accuracy, forecast_errors
from stockwright.operators.demand import compute_recent_demand
from stockwright.operators.dimensions import strictest, with_primary_vendor
from stockwright.operators.fulfilment import (
    otif_summary,
    build_otif_lines,
    warehouse_performance,
)
from stockwright.operators.history import (
    SKU_PRICES_SPEC,
    VENDOR_TERMS_SPEC,
    build_history,
)
from stockwright.operators.inventory import (
    inventory_health,
    get_latest_stock,
    with_stock_cover,
    with_inventory_position,
)
from stockwright.operators.optimizer import with_optimizer_inputs
from stockwright.operators.replenishment import (
    reorder_recommendations,
    with_reorder_signal,
)
from stockwright.operators.vendors import vendor_scorecard
from stockwright.session import apply_tuning_defaults
from stockwright.sources import staging
from stockwright.sources.extracts import (
    POLICY_TABLES,
    get_policy_file_location,
    read_optional_source,
    read_policy,
    read_source,
)
from stockwright.sources.scratch import materialize


def business_day() -> date:
    """Return the default as-of date for queries, which is today."""
    return date.today()


@dataclass
class SupplyNetwork:
    """Staged tables, intermediate DataFrames and marts. Each table is loaded on first access.

    ``as_of`` determines which purchase orders are still open, and defaults to today. ``reuse``
    materializes the two expensive SKU-warehouse aggregations, latest stock and recent demand, to
    avoid recomputing them when several outputs depend on them.
    """

    spark: SparkSession
    data_dir: str
    as_of: date | None = None
    reuse: bool = False

    def __post_init__(self) -> None:
        apply_tuning_defaults(self.spark)
        self.as_of = self.as_of or business_day()
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """Return a raw input table. Only the forecast is optional; it is empty if missing."""
        if table not in self._raw:
            readers = {"planner_forecasts": read_optional_source}
            reader = (
                read_policy
                if table in POLICY_TABLES
                else readers.get(table, read_source)
            )
            self._raw[table] = reader(self.spark, self.data_dir, table)
        return self._raw[table]

    def _policy(self, table: str) -> DataFrame:
        has_policy_file = get_policy_file_location(
            self.spark, self.data_dir, table
        ).exists()
        return strictest(self.raw(table)) if has_policy_file else self.raw(table)

    def _shared(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.reuse else df

    # Staged tables

    @cached_property
    def skus(self) -> DataFrame:
        return staging.stage_skus(self.raw("dim_skus"))

    @cached_property
    def vendors(self) -> DataFrame:
        return staging.stage_vendors(self.raw("dim_vendors"))

    @cached_property
    def warehouses(self) -> DataFrame:
        return staging.stage_warehouses(self.raw("dim_warehouses"))

    @cached_property
    def demand(self) -> DataFrame:
        return staging.stage_demand(self.raw("fact_demand_daily"))

    @cached_property
    def inventory(self) -> DataFrame:
        return staging.stage_inventory(self.raw("fact_inventory_snapshot"))

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("fact_orders"))

    @cached_property
    def shipments(self) -> DataFrame:
        return staging.stage_shipments(self.raw("fact_shipments"))

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return staging.stage_purchase_orders(self.raw("fact_purchase_orders"))

    @cached_property
    def forecast(self) -> DataFrame:
        return staging.stage_forecast(self.raw("planner_forecasts"))

    @cached_property
    def sku_extracts(self) -> DataFrame:
        return staging.stage_skus(self.raw("sku_extracts"))

    @cached_property
    def vendor_extracts(self) -> DataFrame:
        return staging.stage_vendors(self.raw("vendor_extracts"))

    @cached_property
    def service_levels(self) -> DataFrame:
        return self._policy("service_level_targets")

    @cached_property
    def overrides(self) -> DataFrame:
        return self._policy("stockout_cost_overrides")

    # Intermediate DataFrames

    @cached_property
    def products(self) -> DataFrame:
        """SKUs joined with their primary vendor's contract terms."""
        return with_primary_vendor(self.skus, self.vendors)

    @cached_property
    def stock(self) -> DataFrame:
        """Latest inventory snapshot per SKU-warehouse pair."""
        return self._shared(get_latest_stock(self.inventory))

    @cached_property
    def demand_rates(self) -> DataFrame:
        """Trailing 30- and 90-day demand per active SKU-warehouse pair."""
        return self._shared(compute_recent_demand(self.demand))

    @cached_property
    def position(self) -> DataFrame:
        """Inventory position (stock and open purchase orders) per SKU-warehouse pair."""
        return with_inventory_position(self.stock, self.purchase_orders, self.as_of)

    @cached_property
    def cover(self) -> DataFrame:
        """Stock per SKU-warehouse pair with demand, SKU details, days of supply, risk and value."""
        return with_stock_cover(self.stock, self.demand_rates, self.skus)

    @cached_property
    def sourced_cover(self) -> DataFrame:
        """Same as :attr:`cover`, plus the primary vendor's contract terms."""
        return with_stock_cover(self.stock, self.demand_rates, self.products)

    @cached_property
    def signals(self) -> DataFrame:
        """Inventory health and reorder signal per SKU-warehouse pair.

        Computed in a single pass to avoid joining two marts.
        """
        return with_reorder_signal(
            with_stock_cover(self.position, self.demand_rates, self.products)
        )

    @cached_property
    def price_history(self) -> DataFrame:
        """SKU cost and price history, materialized because an as-of join reads it twice."""
        return materialize(build_history(self.sku_extracts, SKU_PRICES_SPEC))

    @cached_property
    def contract_history(self) -> DataFrame:
        """Vendor contract term history, materialized because an as-of join reads it twice."""
        return materialize(build_history(self.vendor_extracts, VENDOR_TERMS_SPEC))

    @cached_property
    def otif_lines(self) -> DataFrame:
        return build_otif_lines(self.shipments, self.orders)

    def with_optimizer_inputs(self, sku_warehouse_df: DataFrame) -> DataFrame:
        """Add this network's costs, service level targets and capacities to SKU-warehouse rows."""
        return with_optimizer_inputs(
            sku_warehouse_df, self.warehouses, self.service_levels, self.overrides
        )

    # Marts

    def inventory_health(self) -> DataFrame:
        return inventory_health(
            self.position,
            self.demand_rates,
            self.skus,
            self.warehouses,
            self.service_levels,
        )

    def otif_summary(self) -> DataFrame:
        return otif_summary(self.otif_lines, self.skus, self.warehouses)

    def vendor_scorecard(self) -> DataFrame:
        return vendor_scorecard(self.purchase_orders, self.vendors)

    def warehouse_performance(self) -> DataFrame:
        return warehouse_performance(self.shipments, self.orders, self.warehouses)

    def forecast_accuracy(self, forecast: DataFrame) -> DataFrame:
        return forecast_accuracy(forecast_errors(forecast, self.demand), self.skus)

    def reorder_recommendations(self, raw_forecast: DataFrame) -> DataFrame:
        """Build the reorder recommendations mart from a raw (unstaged) forecast."""
        return reorder_recommendations(
            self.position,
            self.demand_rates,
            raw_forecast,
            self.products,
            self.service_levels,
        )
