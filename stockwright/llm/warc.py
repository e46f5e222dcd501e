"""Read and write web pages as WARC archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null
from stockwright.llm.warc_source import BLOCK_SCHEMA, HEADER_SCHEMA, WarcDataSource
from stockwright.sources.files import Location
from stockwright.sources.scratch import materialize, working_tables

# Below this size, a payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 100

_PAGE_ID_FIELD = "Page-Id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_source(spark: SparkSession) -> None:
    """Register the ``warc`` format for ``spark.read`` and ``DataFrame.write``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources via the thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path with no scheme against the cluster's default file system, not local disk."""
    return Location(spark, path).qualified().path


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    *,
    blocks: bool = True,
) -> DataFrame:
    """Read the records matching ``condition`` from an archive or, recursively, from a directory.

    Predicates on header columns are pushed down to the scan. If ``blocks`` is false, only headers
    are read. Missing header fields are null, and a directory with no archives yields no rows. A
    truncated or non-WARC file raises an error that includes its path.
    """
    register_source(spark)
    records = spark.read.load(
        _qualify_path(spark, path),
        format="warc",
        schema=f"{HEADER_SCHEMA}, {BLOCK_SCHEMA}" if blocks else HEADER_SCHEMA,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    # Spark 4.1 applies the filters last pushed down to a loaded Python source to all of its scans.
    # This always-true predicate blocks further pushdown, so the result is safe to reuse.
    return records.filter(condition).filter(F.spark_partition_id() >= 0)


def _record_id() -> Column:
    digest = F.md5(F.to_json(F.struct("page_id", "url", "digest", "date")))
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def write_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to a directory of archives.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a ``response``, and the others as
    ``revisit`` records that refer to it. ``captured_at`` defaults to the current time.

    Null HTML becomes an empty payload. The header for a null id or URL is omitted, and line breaks
    in URLs are percent-encoded. Null ids sort last. All rows tied for the smallest id are
    responses, and duplicate rows share a record id. Pages are never split across records. Other
    columns are ignored, and an empty DataFrame writes no files.
    """
    register_source(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = fill_null("html", "").cast("binary")
    captures = pages.select(
        "page_id",
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias(
            "url"
        ),
        F.lit(date).alias("date"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id())

    with working_tables(pages.sparkSession) as materializer:
        original = F.struct(
            F.isnull("page_id").alias("lacks_id"), "page_id", "record_id", "url"
        )
        originals = materializer(
            captures.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(original).alias("original"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
        is_revisit = F.col("original").isNotNull() & ~is_original
        headers = {
            _PAGE_ID_FIELD: F.col("page_id").cast("string"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
        }
        http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
            "binary"
        )
        records = captures.join(originals, "digest", "left").select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            "record_id",
            "date",
            F.col("url").alias("target_uri"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
            F.when(is_revisit, F.col("original.record_id")).alias("refers_to"),
            F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
                "headers"
            ),
            F.when(is_revisit, http_header)
            .otherwise(F.concat(http_header, "payload"))
            .alias("block"),
        )
        records.write.format("warc").mode("append").save(
            _qualify_path(pages.sparkSession, path)
        )


def read_pages(spark: SparkSession, path: str, **content_columns: Column) -> DataFrame:
    """Return one row per response or revisit record, resolving revisits to their original content.

    ``content_columns`` maps column names to expressions over ``payload``. The default is ``html``,
    the payload decoded as text. The other columns are ``page_id``, ``url``, ``record_type`` and
    ``refers_to``, the page id of a revisit's original response. If that response is not in these
    archives, ``refers_to`` and the content columns are null. Archives written by other tools have
    no page ids. Responses are materialized eagerly.
    """
    content_columns = content_columns or {
        "html": F.make_valid_utf8(F.col("payload").cast("string"))
    }
    page_id = F.try_element_at("headers", F.lit(_PAGE_ID_FIELD.lower())).try_cast(
        "long"
    )
    page_columns = [
        page_id.alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]

    responses = read_warc(spark, path, F.col("record_type") == "response")
    responses = materialize(
        responses.withColumns(content_columns).select(
            *page_columns, "record_id", *content_columns
        )
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *content_columns
    )
    revisits = (
        read_warc(spark, path, F.col("record_type") == "revisit", blocks=False)
        .select(*page_columns, F.col("refers_to").alias("record_id"))
        .join(originals.distinct(), "record_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("record_id")
