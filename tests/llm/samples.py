"""Helpers for building and inspecting small document tables in tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Names that the operators use for intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key Looked_Up lookup_key lines rest row found more result shares origin lot weight "
    "node bucket block words hash place position a.b version is_own stays count salt shard"
).split()


def words(count: int, seed: object, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    """Generate synthetic words of two or three syllables."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(
    word_count: int, seed: object, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(words(word_count, seed, syllables))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that each hold their own name, plus a map column that cannot be a grouping key."""
    tags = F.create_map(F.lit("a"), F.lit(1))
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | {"tags": tags}
    )


def assert_columns_preserved(rows: Iterable) -> None:
    for row in rows:
        assert [
            row[name] for name in CONFLICTING_COLUMN_NAMES
        ] == CONFLICTING_COLUMN_NAMES and row["tags"] == {"a": 1}


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def copy_with_changed_columns(
    data_dir: str, output_dir: Path, **overrides: object
) -> str:
    """Copy the documents and labels tables, overriding the given columns in the held-out rows."""
    for table_name in ("documents", "labels"):
        arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        rows = [
            row | overrides if crc32(b"%d" % row["doc_id"]) % 4 == 2 else row
            for row in arrow_table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_table.schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def run_corpus_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query over the documents and benchmark tables and return its rows."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").to_view(table_name)
    return connection.sql(statement).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
