"""Dimension lookups for product, vendor, warehouse and policy attributes.

All lookups are left joins: rows with a null or unmatched key are kept and get null attributes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null

# Default service level and stockout penalty (USD per unit) for SKUs whose class has no policy.
FALLBACK_SERVICE_LEVEL = 0.95
FALLBACK_STOCKOUT_PENALTY = 5.0


def strictest(policy: DataFrame) -> DataFrame:
    """Deduplicate a policy table on its first column, keeping the maximum of each other column.

    Policy tables are maintained by hand, and a duplicate key would fan out every row joined to it.
    """
    key, *value_columns = policy.columns
    return policy.groupBy(key).agg(*[F.max(name).alias(name) for name in value_columns])


def with_primary_vendor(skus: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the name and contract terms of each SKU's primary vendor."""
    primary_vendors = vendors.withColumnRenamed("vendor_id", "primary_vendor_id")
    return skus.join(primary_vendors, "primary_vendor_id", "left")


def with_service_target(skus: DataFrame, service_levels: DataFrame) -> DataFrame:
    """Add the ``target_service_level`` of each SKU's ABC class, or null if the class has none."""
    targets = service_levels.select("abc_class", "target_service_level")
    return skus.join(targets, "abc_class", "left")


def with_service_policy(
    skus: DataFrame, service_levels: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Add the service level and stockout penalty that apply to each SKU; neither is ever null.

    The penalty comes from the SKU override, the ABC class or the fallback, in that order of
    precedence. ``penalty_source`` records which was used.
    """
    penalty_column = "stockout_penalty_per_unit"
    override_penalty = F.col("own_penalty")
    class_penalty = F.col("class_penalty")
    return (
        skus.drop("target_service_level")
        .join(
            overrides.withColumnRenamed(penalty_column, "own_penalty"), "sku_id", "left"
        )
        .join(
            service_levels.withColumnRenamed(penalty_column, "class_penalty"),
            "abc_class",
            "left",
        )
        .withColumns(
            {
                "target_service_level": fill_null(
                    "target_service_level", FALLBACK_SERVICE_LEVEL
                ),
                penalty_column: F.coalesce(
                    override_penalty, class_penalty, F.lit(FALLBACK_STOCKOUT_PENALTY)
                ),
                "penalty_source": F.when(override_penalty.isNotNull(), "override")
                .when(class_penalty.isNotNull(), "class")
                .otherwise("default"),
            }
        )
        .drop("own_penalty", "class_penalty")
    )


def with_dimensions(
    facts: DataFrame,
    skus: DataFrame,
    warehouses: DataFrame,
    vendors: DataFrame,
    service_levels: DataFrame,
) -> DataFrame:
    """Add product, primary vendor, service target and warehouse attributes to a fact table.

    Vendors and service targets are joined to the product dimension first, so the facts are
    shuffled once for all three, in a join whose skewed partitions Spark can split.
    """
    products = with_service_target(with_primary_vendor(skus, vendors), service_levels)
    return facts.join(products, "sku_id", "left").join(
        warehouses, "warehouse_id", "left"
    )
