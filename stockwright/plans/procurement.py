"""Queries for vendors, contracts and delivery performance."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import exposure, point_in_time, reports, vendors
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.scratch import materialize


def vendor_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's trailing-year lead times and late arrivals with its contract terms."""
    network = SupplyNetwork(spark, data_dir)
    return vendors.vendor_lead_times(network.purchase_orders, network.vendors)


def vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-year spend per vendor, including retired vendors."""
    return vendors.vendor_spend(SupplyNetwork(spark, data_dir).purchase_orders)


def vendor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked vendor scores with country, spend and defect cost."""
    scorecard_df = materialize(SupplyNetwork(spark, data_dir).vendor_scorecard())
    return reports.vendor_leaderboard(scorecard_df, vendors.vendor_scores(scorecard_df))


def best_and_worst_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors with the best and worst composite scores."""
    scorecard_df = SupplyNetwork(spark, data_dir).vendor_scorecard()
    return vendors.best_and_worst_vendor(vendors.with_scores(scorecard_df))


def vendors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lateness and vendor score per sourcing country."""
    scorecard_df = SupplyNetwork(spark, data_dir).vendor_scorecard()
    return reports.vendors_by_country(vendors.with_scores(scorecard_df))


def vendor_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly 90th-percentile vendor score; an increase means worse performance."""
    network = SupplyNetwork(spark, data_dir)
    return vendors.vendor_score_trend(network.purchase_orders, network.vendors)


def vendor_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's late deliveries and the customer orders short-filled during them."""
    network = SupplyNetwork(spark, data_dir)
    return vendors.vendor_delay_impact(network.purchase_orders, network.orders)


def bullwhip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's trailing-year ratio of weekly purchasing to demand variability."""
    network = SupplyNetwork(spark, data_dir)
    return exposure.bullwhip_ratio(network.demand, network.purchase_orders)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 lead times per sourcing country and quarter."""
    network = SupplyNetwork(spark, data_dir)
    return vendors.approx_lead_time_percentiles(
        network.purchase_orders, network.vendors
    )


def po_contract_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase order to the contract terms in effect when it was placed."""
    network = SupplyNetwork(spark, data_dir)
    return point_in_time.join_po_contract_as_of(
        network.purchase_orders, network.contract_history
    )


def lead_time_shift_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vendor's quarterly lead time change into contract and delivery components."""
    return point_in_time.lead_time_shift_by_quarter(po_contract_as_of(spark, data_dir))
