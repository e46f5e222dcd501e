"""Readers for an extract directory, where each ``<table>.parquet`` is a file or a directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from stockwright.sources.csv_files import read_csv
from stockwright.sources.files import Location
from stockwright.sources.schemas import (
    SCHEMAS,
    MissingInputError,
    get_declared_columns,
    create_empty_df,
    require_columns,
)

# Default service policy, used unless the data directory provides one. Each entry is
# (ABC class, target service level, stockout penalty in USD per unit).
DEFAULT_SERVICE_LEVELS = (("A", 0.98, 12.5), ("B", 0.95, 5.0), ("C", 0.90, 2.0))

POLICY_TABLES = ("service_level_targets", "stockout_cost_overrides")


def source_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    Spark would silently read a missing column as null, so this inspects the stored schema first.
    It raises on a missing table or column and casts mismatched physical types, such as dates stored
    as timestamps.
    """
    return _conform_to_schema(read_as_stored(spark, data_dir, table), data_dir, table)


def read_as_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its stored schema. A table without files has no rows and no columns."""
    path = source_path(data_dir, table)
    try:
        if Location(spark, path).exists():
            return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return create_empty_df(spark, StructType())


def _conform_to_schema(raw_df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Validate ``raw_df`` against the table's declared schema and cast it to that schema."""
    if not raw_df.columns:
        raise MissingInputError(f"there is no table at {source_path(data_dir, table)}")
    declared_schema = StructType.fromDDL(SCHEMAS[table])
    require_columns(raw_df, declared_schema.names, table)
    # Spark reads nanosecond timestamps as integers.
    timestamp_columns = {
        field.name: F.expr(
            f"timestampadd(MICROSECOND, {field.name} div 1000, TIMESTAMP_NTZ '1970-01-01')"
        )
        for field in declared_schema
        if field.dataType in (DateType(), TimestampNTZType())
        and raw_df.schema[field.name].dataType == LongType()
    }
    return raw_df.withColumns(timestamp_columns).to(declared_schema)


def read_optional_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it does not exist yet."""
    if Location(spark, source_path(data_dir, table)).exists():
        return read_source(spark, data_dir, table)
    return create_empty_df(spark, SCHEMAS[table])


def get_policy_file_location(
    spark: SparkSession, directory: str, table: str
) -> Location:
    """Return the location of a policy table's manually maintained CSV file."""
    return Location(spark, f"{directory}/{table}.csv")


def read_policy(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a policy table, preferring a manually maintained ``<table>.csv`` in ``data_dir``."""
    csv_file = get_policy_file_location(spark, data_dir, table)
    if csv_file.exists():
        return read_csv(spark, csv_file.path, SCHEMAS[table])
    if table == "service_level_targets":
        return default_service_levels(spark)
    return read_source(spark, data_dir, table)


def default_service_levels(spark: SparkSession) -> DataFrame:
    """Return the default service policy as a DataFrame."""
    rows = (
        f"({name!r}, {level}D, {penalty}D)"
        for name, level, penalty in DEFAULT_SERVICE_LEVELS
    )
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(
        *get_declared_columns("service_level_targets")
    )


def stream_source(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    Any existing files are validated, and their schema determines which casts are applied.
    """
    source = Location(spark, source_path(data_dir, table))
    # The file source requires a directory or a glob, so match a single file with a glob.
    path = source_path(data_dir, "{" + table + "}") if source.is_file() else source.path
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if (existing_df := read_as_stored(spark, data_dir, table)).columns:
        return _conform_to_schema(
            reader.schema(existing_df.schema).parquet(path), data_dir, table
        )
    return reader.schema(SCHEMAS[table]).parquet(path)
