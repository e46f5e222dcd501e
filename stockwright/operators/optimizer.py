"""Reorder points that minimise the expected holding and stockout cost over one lead time.

Each SKU-warehouse pair's reorder point is bounded below by its service target and above by half
the warehouse capacity. Pairs are independent unless they share capacity, so the grid search is a
plain projection that needs neither a solver nor a shuffle.

The steps share these intermediate columns:

- ``mean`` and ``spread``: the mean and standard deviation of demand over one lead time.
- ``carrying``: the cost of holding one unit for one lead time.
- ``floor`` and ``ceiling``: the lower and upper bounds on the reorder point.
- ``textbook``: the reorder point at the uniform textbook service level.
- ``chance``: the stockout probability at which one more unit costs as much as it saves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName, column, fill_null
from stockwright.functions.normal import normal_quantile
from stockwright.functions.policy import (
    expected_holding_cost,
    expected_stockout_cost,
    safety_stock,
    service_level_z,
)
from stockwright.operators.dimensions import with_service_policy
from stockwright.operators.replenishment import planning_lead_time
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY
from stockwright.sources.scratch import materialize

# Daily holding cost as a fraction of unit cost, the capacity assumed for an unknown warehouse, the
# uniform service level that savings are measured against, and the grid search size.
HOLDING_RATE = 0.0008
FALLBACK_CAPACITY = 100_000
TEXTBOOK_SERVICE_LEVEL = 0.99
NUM_CANDIDATES = 25

# Amounts in USD below this are numerical noise.
COST_TOLERANCE = 1e-6

INPUT_COLUMNS = [
    *SKU_WAREHOUSE_KEY,
    "avg_daily_demand",
    "std_daily_demand",
    "lead_time_days",
    "holding_cost_per_unit_per_day",
    "stockout_penalty_per_unit",
    "target_service_level",
    "capacity_units",
]
RESULT_COLUMNS = [
    *SKU_WAREHOUSE_KEY,
    "reorder_point_optimized",
    "reorder_point_textbook",
    "expected_holding_cost",
    "expected_stockout_cost",
    "expected_total_cost",
    "cost_savings_vs_textbook",
]

_PENALTY_COLUMN = "stockout_penalty_per_unit"
_MIN_STDDEV = 1e-9

# With this many standard deviations of safety stock, the stockout probability is below 1e-32.
_NO_STOCKOUT_Z = 12

# These settings narrow the shadow price interval enough for interpolation to be accurate to
# about ten digits.
_SEARCH_PASSES = 3
_SEARCH_STEPS = 64


def with_optimizer_inputs(
    pairs: DataFrame,
    warehouses: DataFrame,
    service_levels: DataFrame,
    overrides: DataFrame,
    holding_rate: float = HOLDING_RATE,
) -> DataFrame:
    """Add the :data:`INPUT_COLUMNS` to pairs that already have demand, product and vendor columns."""
    return (
        with_service_policy(pairs, service_levels, overrides)
        .join(
            warehouses.select("warehouse_id", "capacity_units"), "warehouse_id", "left"
        )
        .withColumns(
            {
                "avg_daily_demand": F.col("avg_daily_demand_30d"),
                "std_daily_demand": F.col("units_std_90d"),
                "lead_time_days": planning_lead_time(),
                "holding_cost_per_unit_per_day": holding_rate * F.col("unit_cost"),
                "capacity_units": fill_null("capacity_units", FALLBACK_CAPACITY),
            }
        )
    )


def _is_solvable() -> Column:
    return F.expr(
        "avg_daily_demand > 0 AND std_daily_demand >= 0 AND lead_time_days >= 0"
        " AND target_service_level > 0 AND target_service_level < 1"
        f" AND holding_cost_per_unit_per_day IS NOT NULL AND {_PENALTY_COLUMN} IS NOT NULL"
    )


def _with_cost_terms(inputs: DataFrame) -> DataFrame:
    """Add the intermediate columns except ``chance``. ``mean`` is null for unsolvable pairs."""
    lead_time = F.col("lead_time_days")
    mean = F.col("mean")
    textbook_z = service_level_z(TEXTBOOK_SERVICE_LEVEL)
    demand_stddev = F.col("std_daily_demand") * F.sqrt(lead_time)
    return (
        inputs.withColumns(
            {
                "mean": F.when(_is_solvable(), F.col("avg_daily_demand") * lead_time),
                "spread": F.greatest(demand_stddev, F.lit(_MIN_STDDEV)),
                "carrying": F.col("holding_cost_per_unit_per_day") * lead_time,
            }
        )
        .withColumns(
            {
                "floor": mean
                + normal_quantile("target_service_level") * F.col("spread"),
                "textbook": mean
                + safety_stock(textbook_z, "std_daily_demand", lead_time),
            }
        )
        .withColumn(
            "ceiling", F.greatest(F.col("floor") + 1, F.col("capacity_units") / 2)
        )
    )


def _with_candidate_spacing(cost_terms: DataFrame, candidates: int) -> DataFrame:
    if candidates < 2:
        raise ValueError(f"at least two candidates are needed, not {candidates}")
    return cost_terms.withColumn(
        "spacing", (F.col("ceiling") - F.col("floor")) / (candidates - 1)
    )


def _candidate_point(number: Column) -> Column:
    return F.col("floor") + number * F.col("spacing")


def _z_score(point: Column) -> Column:
    return (point - F.col("mean")) / F.col("spread")


def _cost_struct(point: Column, z: Column) -> Column:
    return F.struct(
        point.alias("point"),
        expected_holding_cost(point - F.col("mean"), "carrying").alias("holding"),
        expected_stockout_cost(z, "spread", _PENALTY_COLUMN).alias("stockout"),
    )


def _total_cost(costs: ColumnOrName) -> Column:
    return column(costs)["holding"] + column(costs)["stockout"]


def _zero_if_negligible(amount: Column) -> Column:
    return F.when(F.abs(amount) < COST_TOLERANCE, 0.0).otherwise(amount)


def _cost_columns(costs_column: str) -> dict[str, Column]:
    return {
        "expected_holding_cost": _zero_if_negligible(F.col(costs_column)["holding"]),
        "expected_stockout_cost": _zero_if_negligible(F.col(costs_column)["stockout"]),
        "expected_total_cost": _zero_if_negligible(_total_cost(costs_column)),
    }


def _with_best_candidate(
    cost_terms: DataFrame, candidates: int, rival: str
) -> DataFrame:
    """Add cost structs for the cheapest candidate (``best``) and a comparison point (``rival``).

    Ties go to the lowest reorder point. Candidates above the first one with negligible stockout
    risk only add holding cost, so they are pruned. Usually that leaves two.
    """
    no_stockout_point = F.col("mean") + _NO_STOCKOUT_Z * F.col("spread")
    num_steps = F.when(
        F.col("carrying") >= 0,
        F.try_divide(no_stockout_point - F.col("floor"), "spacing"),
    )
    last_index = F.ceil(F.least(num_steps, F.lit(candidates - 1)))
    grid = F.transform(F.sequence(F.lit(0), last_index), _candidate_point)
    point_costs = F.zip_with("points", F.transform("points", _z_score), _cost_struct)
    total_costs = F.transform(
        F.slice("priced", 1, F.size("priced") - 1), lambda costs: _total_cost(costs)
    )
    is_min_cost = F.transform(
        "totals", lambda cost: cost <= F.array_min("totals") + COST_TOLERANCE
    )
    return (
        _with_candidate_spacing(cost_terms, candidates)
        .withColumn(
            "points",
            F.when(F.col("mean").isNotNull(), F.array_append(grid, F.col(rival))),
        )
        .withColumn("priced", point_costs)
        .withColumn("totals", total_costs)
        .withColumns(
            {
                "best": F.element_at(
                    "priced", F.array_position(is_min_cost, True).cast("int")
                ),
                "rival": F.element_at("priced", -1),
            }
        )
    )


def with_optimized_reorder_point(
    inputs: DataFrame, candidates: int = NUM_CANDIDATES
) -> DataFrame:
    """Add the lowest-cost reorder point on an evenly spaced grid, with its costs and savings.

    Savings are relative to the textbook point at a uniform service level and may be negative. The
    new columns are null for pairs with no demand or invalid inputs.
    """
    result_columns = {
        "reorder_point_optimized": F.col("best.point"),
        "reorder_point_textbook": F.col("textbook"),
        **_cost_columns("best"),
        "cost_savings_vs_textbook": _zero_if_negligible(
            _total_cost("rival") - _total_cost("best")
        ),
    }
    solved = _with_best_candidate(
        _with_cost_terms(inputs), candidates, rival="textbook"
    )
    return solved.withColumns(result_columns).select(*inputs.columns, *result_columns)


def optimize_reorder_points(
    inputs: DataFrame, candidates: int = NUM_CANDIDATES
) -> DataFrame:
    """Return the results of :func:`with_optimized_reorder_point` for solvable pairs only."""
    solvable = inputs.select(INPUT_COLUMNS).filter(_is_solvable())
    return with_optimized_reorder_point(solvable, candidates).select(RESULT_COLUMNS)


def reorder_cost_curve(
    inputs: DataFrame, candidates: int = NUM_CANDIDATES
) -> DataFrame:
    """Return the expected costs at every candidate reorder point, for sensitivity analysis."""
    point = F.col("reorder_point")
    return (
        _with_candidate_spacing(
            _with_cost_terms(inputs.filter(_is_solvable())), candidates
        )
        .withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(candidates - 1))))
        .withColumn("reorder_point", _candidate_point(F.col("candidate")))
        .withColumn("z", _z_score(point))
        .select(
            *SKU_WAREHOUSE_KEY,
            "candidate",
            point,
            _cost_struct(point, F.col("z")).alias("costs"),
        )
        .withColumns(_cost_columns("costs"))
        .drop("costs")
    )


def _optimal_stockout_probability(shadow_price: Column | float = 0.0) -> Column:
    return F.try_divide(F.col("carrying") + shadow_price, _PENALTY_COLUMN)


def _newsvendor_point(if_free: str) -> Column:
    """Return the reorder point for stockout probability ``chance``, clamped to the pair's bounds.

    ``if_free`` names the bound to use when holding stock costs nothing.
    """
    unconstrained = F.col("mean") - F.col("spread") * normal_quantile("chance")
    carrying_cost = F.col("carrying")
    forced_bound = F.when(carrying_cost >= F.col(_PENALTY_COLUMN), F.col("floor")).when(
        carrying_cost <= 0, F.col(if_free)
    )
    # The quantile is null where a unit costs more than its penalty, so the lower bound applies.
    return F.least(
        F.greatest(unconstrained, F.coalesce(forced_bound, "floor")),
        F.coalesce(forced_bound, "ceiling"),
    )


def compute_newsvendor_reorder_points(
    inputs: DataFrame, candidates: int = NUM_CANDIDATES
) -> DataFrame:
    """Compute each pair's closed-form optimum and its savings over the best grid candidate."""
    # Stock up to mean demand has no holding cost, which matters for service targets below 50%.
    zero_holding_point = F.when(F.col(_PENALTY_COLUMN) > 0, F.least("mean", "ceiling"))
    exact_points = (
        _with_cost_terms(inputs.filter(_is_solvable()))
        .withColumn("chance", _optimal_stockout_probability())
        .withColumn(
            "reorder_point",
            F.greatest(_newsvendor_point(if_free="ceiling"), zero_holding_point),
        )
    )
    return _with_best_candidate(exact_points, candidates, rival="reorder_point").select(
        *SKU_WAREHOUSE_KEY,
        "reorder_point",
        _zero_if_negligible(_total_cost("rival")).alias("expected_total_cost"),
        _zero_if_negligible(_total_cost("best") - _total_cost("rival")).alias(
            "savings_vs_candidates"
        ),
    )


def _search_shadow_prices(
    adjustable_pairs: DataFrame, warehouses: DataFrame, point: Column
) -> DataFrame:
    """Find each warehouse's lowest shadow ``price`` that satisfies its capacity constraint.

    Stock above the lower bounds must fit in the remaining capacity, ``room``. Each pass evaluates
    a price grid for all warehouses at once and narrows it to the interval where the stock starts
    to fit. A pass is one scan with partial aggregation, so even the largest warehouse stays
    distributed across the cluster. Reorder points respond to price relative to carrying cost, so
    the grid is log-spaced and scaled by the warehouse's lowest carrying cost, ``cheapest``.
    """
    low, high, log_price, overflow = map(F.col, ("low", "high", "level", "overflow"))
    group_columns = ["warehouse_id", "room", "cheapest"]
    price = F.expm1(log_price) * F.col("cheapest")
    over_capacity = overflow > 0
    within_capacity = overflow <= 0
    interval_aggs = [
        F.coalesce(F.max(F.when(over_capacity, log_price)), F.min(log_price)).alias(
            "low"
        ),
        F.coalesce(F.min(F.when(within_capacity, log_price)), F.max(log_price)).alias(
            "high"
        ),
        F.min(F.when(over_capacity, overflow)).alias("over"),
        F.max(F.when(within_capacity, overflow)).alias("under"),
    ]
    intervals = warehouses.selectExpr(
        *group_columns, "0D AS low", "log1p(prohibitive / cheapest) AS high"
    )
    for _ in range(_SEARCH_PASSES):
        intervals = materialize(
            adjustable_pairs.join(intervals, "warehouse_id")
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(_SEARCH_STEPS))))
            .withColumn("level", low + (high - low) * F.col("step") / _SEARCH_STEPS)
            .withColumn("chance", _optimal_stockout_probability(price))
            .groupBy(*group_columns, "step", log_price)
            .agg((F.sum(point - F.col("floor")) - F.col("room")).alias("overflow"))
            .groupBy(*group_columns)
            .agg(*interval_aggs)
        )
    interpolation_weight = fill_null(
        F.col("over") / (F.col("over") - F.col("under")), 1.0
    )
    interpolated = intervals.withColumn(
        "level", low + (high - low) * interpolation_weight
    )
    return interpolated.select("warehouse_id", price.alias("price"))


def optimize_with_shared_capacity(inputs: DataFrame) -> DataFrame:
    """Compute the lowest-cost reorder points under a shared capacity constraint per warehouse.

    A warehouse's points may sum to no more than its capacity or its textbook policy total. Each
    warehouse gets a shadow price (Lagrange multiplier) that is raised until the points fit.
    Service-level lower bounds take precedence over the limit. The search runs eagerly.
    """
    point = _newsvendor_point(if_free="floor")
    cost_terms = materialize(
        _with_cost_terms(inputs.select(INPUT_COLUMNS).filter(_is_solvable()))
        .withColumn("chance", _optimal_stockout_probability())
        .withColumn("wanted", point - F.col("floor"))
    )
    limit = F.least(F.max("capacity_units"), F.sum("textbook"))
    price_at_floor = F.col(_PENALTY_COLUMN) * (
        1 - F.col("target_service_level")
    ) - F.col("carrying")
    is_adjustable = F.col("wanted") > 0
    warehouses = materialize(
        cost_terms.groupBy("warehouse_id").agg(
            limit.alias("warehouse_limit"),
            (limit - F.sum("floor")).alias("room"),
            F.sum("wanted").alias("demanded"),
            F.min(F.when(is_adjustable, F.col("carrying"))).alias("cheapest"),
            F.max(F.when(is_adjustable, price_at_floor)).alias("prohibitive"),
        )
    )
    constrained_warehouses = warehouses.filter(
        (F.col("room") > 0) & (F.col("demanded") > F.col("room"))
    )
    shadow_prices = _search_shadow_prices(
        cost_terms.filter(is_adjustable), constrained_warehouses, point
    )
    floor_if_full = F.when(F.col("room") <= 0, F.col("floor"))
    return (
        cost_terms.join(warehouses, "warehouse_id")
        .join(shadow_prices, "warehouse_id", "left")
        .withColumn("chance", _optimal_stockout_probability(fill_null("price", 0.0)))
        .select(
            *SKU_WAREHOUSE_KEY,
            "warehouse_limit",
            F.least(point, floor_if_full).alias("reorder_point"),
        )
    )
