"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.files import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of the setting values saved by in-progress writes. The bottom entry is the
# session's original value and is restored last, regardless of the order in which writes finish.
_SAVED_CLEANUP_SETTINGS: dict[str, list[str]] = {}
_CLEANUP_LOCK = Lock()

# Eagerly writes a DataFrame to shared storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured in ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a directory on shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark))


def _materialize_to_parquet(
    rows: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.mode("append").options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Eagerly compute ``rows`` once and truncate its lineage.

    The result is written as Parquet, so downstream steps benefit from column pruning and Spark
    chooses join strategies from the actual size instead of an estimate. For very large rows,
    ``rows_per_file`` bounds how much a reader holds in memory.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession).path, rows_per_file
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup until the last thread using this context exits it."""
    session_id = spark._jsparkSession.sessionUUID()
    with _CLEANUP_LOCK:
        saved_values = _SAVED_CLEANUP_SETTINGS.setdefault(session_id, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, saved_values.pop())
            if not saved_values:
                del _SAVED_CLEANUP_SETTINGS[session_id]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` for results needed only inside the ``with`` block.

    A long job then needs disk space for its largest step instead of all steps combined: each step's
    shuffle files are deleted as soon as it is written, and the tables are deleted when the block
    exits. Results that outlive the block must be written with :func:`materialize` itself.
    """
    scratch_dir = create_scratch_folder(spark)
    step_ids = count()

    def materialize_temp(rows: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(spark):
            return _materialize_to_parquet(rows, f"{scratch_dir.path}/{next(step_ids)}")

    try:
        yield materialize_temp
    finally:
        scratch_dir.remove()
