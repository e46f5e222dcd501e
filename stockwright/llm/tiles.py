"""Partition the members of a bucket into bounded-size cells, each compared within a single task.

Members are rows with a ``bucket`` and a ``node`` id. A tile is a hash partition of a bucket, and a
cell contains one or two tiles.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import total
from stockwright.llm.corpus import skew_safe_join
from stockwright.sources.scratch import Materializer

# Minimum size counted for a member, which bounds the number of members per tile.
_MIN_ROW_SIZE = 1000

# Tiles may be smaller by this factor when members are compared with only a few others. This
# balances the load across tasks and avoids unnecessary comparisons.
SMALL_TILES_PER_TILE = 20

# Cells are assigned to tasks at random, so several per task are needed to keep all tasks busy.
_CELLS_PER_TASK = 3


def _total_clamped_size(size_col: str, capacity: int) -> Column:
    return F.sum(F.least(F.greatest(size_col, F.lit(_MIN_ROW_SIZE)), F.lit(capacity)))


def tile_count(size_col: str, capacity: int) -> Column:
    """Return an aggregate for the number of tiles needed so that each holds about ``capacity``."""
    return F.ceil(_total_clamped_size(size_col, capacity) / capacity)


def assigned_tile(count_col: str) -> Column:
    """Return a one-element array with the member's hash-assigned tile, from 1 to ``count_col``."""
    return F.array(F.pmod(F.xxhash64("bucket", "node"), count_col) + 1)


def all_tiles(count_col: str) -> Column:
    """Return an array of all tiles, to replicate a member that must be compared with all others."""
    return F.sequence(F.lit(1), count_col)


def assign_to_cells(members: DataFrame, *tile_arrays: Column) -> DataFrame:
    """Assign each ``node`` to one ``cell`` of its bucket per tile combination in ``tile_arrays``."""
    tile_cols = [f"side_{i}" for i in range(len(tile_arrays))]
    for tile_col, tiles in zip(tile_cols, tile_arrays):
        members = members.withColumn(tile_col, F.explode(tiles))
    return members.select(F.xxhash64("bucket", *tile_cols).alias("cell"), "node")


def build_grid_cells(
    probes: DataFrame,
    members: DataFrame,
    size_col: str,
    capacity: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Build a grid of cells that pairs each probe row with every member of its bucket.

    A probe tile holds at most ``capacity``, or less if needed to give every task several cells.
    Member tiles are about the same size as the bucket's probe tiles.
    """
    load = _total_clamped_size(size_col, capacity).cast("double")
    probe_stats = probes.groupBy("bucket").agg(
        load.alias("seeking"), F.count("*").alias("seekers")
    )
    member_stats = members.groupBy("bucket").agg(
        load.alias("held"), F.count("*").alias("members")
    )
    bucket_stats = materialize_temp(member_stats.join(probe_stats, "bucket"))
    (total_cost,) = bucket_stats.agg(total(F.col("seeking") * F.col("held"))).first()
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_tile_size = capacity / SMALL_TILES_PER_TILE
    tile_size = min(
        max(sqrt(total_cost / n_tasks / _CELLS_PER_TASK), min_tile_size), capacity
    )

    grid_rows = F.ceil(F.col("seeking") / tile_size)
    member_tile_size = F.greatest(F.col("seeking") / grid_rows, F.lit(min_tile_size))
    grid_columns = F.least(F.ceil(F.col("held") / member_tile_size), "members")
    grid_shapes = bucket_stats.withColumns(
        {"rows": F.least(grid_rows, "seekers"), "columns": grid_columns}
    )
    grid_shapes = materialize_temp(grid_shapes.select("bucket", "rows", "columns"))
    probes, members = (
        skew_safe_join(df, grid_shapes, "bucket") for df in (probes, members)
    )
    probe_cells = assign_to_cells(probes, assigned_tile("rows"), all_tiles("columns"))
    return probe_cells.union(
        assign_to_cells(members, all_tiles("rows"), assigned_tile("columns"))
    )
