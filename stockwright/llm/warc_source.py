"""The ``warc`` Spark data source for reading and writing web archives.

Files are bin-packed into partitions by size. Filters on header columns are pushed down: a task
parses each record's headers and, if they do not match, skips the block without decoding it. All
blocks are skipped if the read schema has no :data:`BLOCK_SCHEMA` columns. Paths are opened with
Arrow file systems (local and mounted directories, HDFS, S3, etc.). Read through
:func:`stockwright.llm.warc.read_warc`, which stops pushed filters from leaking between scans.
"""

import operator
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from gzip import BadGzipFile
from io import BufferedReader
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.llm.warc_format import (
    MalformedArchiveError,
    encode_gzip_record,
    read_records,
    split_block,
)

# Header fields exposed as top-level columns. Dates stay ISO 8601 strings, which sort correctly.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
HEADER_SCHEMA = ", ".join(f"{name} string" for name in ("file", *HEADER_FIELDS))
HEADER_SCHEMA += ", content_length bigint, headers map<string,string>"
BLOCK_SCHEMA = "http_status int, http_headers map<string,string>, payload binary"

_BLOCK_COLUMN_NAMES = ("http_status", "http_headers", "payload")
_PUSHDOWN_ATTRIBUTES = {(name,) for name in ("file", *HEADER_FIELDS, "content_length")}

_DEFAULT_MAX_PARTITION_BYTES = 128 << 20
_DEFAULT_MAX_FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 2000

_COMPARISON_OPERATORS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, options: value in options
    or (None if None in options else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_NULL_AWARE_FILTERS = (source.IsNull, source.IsNotNull, source.EqualNullSafe)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri = (
        quote(path, safe="/:@")
        if urlsplit(path).scheme
        else Path(path).absolute().as_uri()
    )
    return FileSystem.from_uri(uri)


def _can_push_down(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _can_push_down(condition.child)
    is_supported = isinstance(condition, (*_COMPARISON_OPERATORS, *_NULL_AWARE_FILTERS))
    return is_supported and condition.attribute in _PUSHDOWN_ATTRIBUTES


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, source.IsNotNull):
        return value is not None
    if isinstance(condition, _NULL_AWARE_FILTERS):
        return value == getattr(condition, "value", None)
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(condition)](value, condition.value)
    )


def _build_header_row(path: str, headers: dict[str, str]) -> dict:
    row = {
        "file": path,
        "content_length": int(headers["content-length"]),
        "headers": headers,
    }
    return row | {
        name: headers.get(field.lower()) for name, field in HEADER_FIELDS.items()
    }


class WarcReader(source.DataSourceReader):
    """Reads one file, or all non-hidden ``.warc`` and ``.warc.gz`` files under a directory."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, min_partitions: int
    ) -> None:
        self.path = path
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.conditions = [
            condition for condition in filters if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole files into partitions, since gzipped archives are not splittable."""
        fs, root = _resolve_filesystem(self.path)
        files = [fs.get_file_info(root)]
        if files[0].type != FileType.File:
            files = [
                file
                for file in fs.get_file_info(FileSelector(root, recursive=True))
                if file.is_file
                and file.base_name.endswith((".warc", ".warc.gz"))
                and not file.base_name.startswith((".", "_"))
            ]
        target_bytes = min(
            self.partition_bytes, sum(file.size for file in files) / self.min_partitions
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(group) for group in file_groups]

    def rows_of(self, fs: FileSystem, path: str) -> Iterator[dict]:
        """Yield a row for each record in the file that matches the pushed-down filters."""
        needs_block = not set(_BLOCK_COLUMN_NAMES).isdisjoint(self.schema.names)
        with fs.open_input_file(path) as file:
            try:
                for record in read_records(BufferedReader(file, 1 << 20), file.size()):
                    row = _build_header_row(path, record.headers)
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        if needs_block:
                            row.update(zip(_BLOCK_COLUMN_NAMES, split_block(record)))
                        yield row
            except (MalformedArchiveError, EOFError, BadGzipFile, zlib.error) as error:
                raise MalformedArchiveError(f"{path}: {error}") from error

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = _resolve_filesystem(self.path)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self.rows_of(fs, path) for path in partition.value
        ):
            rows.append(row)
            buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


def _serialize_row(row: dict) -> bytes:
    headers = {field: row.get(name) for name, field in HEADER_FIELDS.items()}
    reserved_names = {"content-length", *map(str.lower, headers)}
    headers |= {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved_names
    }
    non_null_headers = {
        name: value for name, value in headers.items() if value is not None
    }
    return encode_gzip_record(non_null_headers, row["block"] or b"")


class WarcWriter(source.DataSourceArrowWriter):
    """Appends rows of header columns, extra ``headers`` and a ``block`` to a directory of archives.

    Tasks write hidden staging files, and only those from committed task attempts are renamed to
    their final names. Executor loss and task retries therefore cannot produce duplicate records.
    """

    def __init__(self, path: str, file_bytes: int) -> None:
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = _resolve_filesystem(self.path)
        fs.create_dir(output_dir)
        members = (
            _serialize_row(row)
            for batch in iterator
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid4().hex}.warc.gz")
            staging_path = f"{output_dir}/.{file_names[-1]}"
            with fs.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, output_dir = _resolve_filesystem(self.path)
        fs.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, output_dir = _resolve_filesystem(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            with suppress(FileNotFoundError):
                fs.delete_file(f"{output_dir}/.{name}")


class WarcDataSource(source.DataSource):
    """The ``warc`` data source.

    Read options: ``maxPartitionBytes`` and ``minPartitions``. Write option: ``maxFileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADER_SCHEMA}, {BLOCK_SCHEMA}"

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(
            self.options.get("maxPartitionBytes", _DEFAULT_MAX_PARTITION_BYTES)
        )
        min_partitions = int(self.options.get("minPartitions", 1))
        return WarcReader(self.options["path"], schema, partition_bytes, min_partitions)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(
            self.options["path"],
            int(self.options.get("maxFileBytes", _DEFAULT_MAX_FILE_BYTES)),
        )
