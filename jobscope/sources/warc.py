"""WARC archive files as tables: reading them whole, fetching single records, writing them.

Files lie below a root folder and are named by their path from there, as the URL index
names them. Reading whole files cuts them into byte ranges, so one large file keeps many
tasks busy. Fetching sorts index rows by file and offset and asks the storage only for
the byte ranges they point at. Every task holds a few megabytes at a time.

Files are read with pyarrow's file systems: local paths, and URIs such as s3:// or gs://.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from jobscope.functions import records as R
from jobscope.schemas import ARCHIVE_SCHEMA, RECORD_SCHEMA
from jobscope.session import ship_by_value, stored
from jobscope.sources import members as M

ship_by_value(__name__)
ship_by_value(M.__name__)

POINTER = ["warc_filename", "warc_record_offset", "warc_record_length"]
SPLIT_BYTES = 128 << 20
#: Small files share a task up to this size in all, as a task has fixed costs of its own.
SHARED_BYTES = 8 << 20
#: Pages that one task fetches; records up to GAP bytes apart share a request of up to RANGE bytes.
TASK_BYTES, GAP, RANGE = 32 << 20, 64 << 10, 8 << 20
#: Payload bytes that a task sends to Spark at a time.
BATCH_BYTES = 8 << 20


def _folder(root: str):
    """The file system of a folder, and the folder's path there."""
    import pyarrow.fs as pafs

    if re.match(r"[a-z][a-z0-9+.-]*:/", root):
        return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root).rstrip("/"))
    return pafs.LocalFileSystem(), root.rstrip("/")


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row["payload"]) + 1000
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


# ------------------------------------------------------------------ whole files


class ArchivePart(InputPartition):
    """What one task reads: the records that begin between two bytes of a file, for one or more small files."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        super().__init__(spans)
        self.spans = spans


def _shared(spans: Iterable[tuple[str, int, int]], most: int) -> Iterator[list[tuple[str, int, int]]]:
    """Neighbouring (name, start, end) spans together, up to most bytes; a larger one stays alone."""
    group, size = [], 0
    for span in spans:
        length = span[2] - span[1]
        if group and size + length > most:
            yield group
            group, size = [], 0
        group.append(span)
        size += length
    if group:
        yield group


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.root, self.split = options["path"], int(options["split_bytes"])
        self.types = [t for t in options["types"].split(",") if t]
        self.schema = to_arrow_schema(schema)

    def partitions(self) -> Sequence[InputPartition]:
        import pyarrow.fs as pafs

        fs, base = _folder(self.root)
        found = fs.get_file_info(pafs.FileSelector(base, recursive=True))
        files = sorted((f.path[len(base) :].lstrip("/"), f.size) for f in found if f.path.endswith((".warc", ".warc.gz")) and f.is_file)
        spans = ((name, at, min(at + self.split, size)) for name, size in files for at in range(0, size, self.split))
        return [ArchivePart(group) for group in _shared(spans, min(self.split, SHARED_BYTES))] or [ArchivePart([])]

    def read(self, part: ArchivePart) -> Iterator[pa.RecordBatch]:
        fs, base = _folder(self.root)
        for name, start, end in part.spans:
            with fs.open_input_file(f"{base}/{name}") as file:
                source = M.ByteSource(file.read_at, file.size())
                yield from _batches(self._rows(name, M.members(source, start, end)), self.schema)

    def _rows(self, name: str, members: Iterable[M.Member]) -> Iterator[dict]:
        for member in members:
            row = M.record_row(member, name)
            if self.types and row.get("warc_type") and row["warc_type"] not in self.types:
                continue
            if "payload_digest" in self.schema.names:
                row["payload_digest"] = M.payload_digest(row["payload"])
            yield row


class ArchiveFiles(DataSource):
    """spark.read.format('warc-archive') with options path, columns, types and split_bytes."""

    @classmethod
    def name(cls) -> str:
        return "warc-archive"

    def schema(self) -> T.StructType:
        return T.StructType([ARCHIVE_SCHEMA[c] for c in self.options["columns"].split(",")])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return ArchiveReader(dict(self.options), schema)


def read_archives(
    spark: SparkSession, root: str, columns: Sequence[str] = tuple(ARCHIVE_SCHEMA.names), types: Sequence[str] = (), split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Every record of the .warc and .warc.gz files below root, as the given columns of ARCHIVE_SCHEMA.

    types keeps records of these WARC types, and damaged stretches whose type is unknown. Only
    the given columns leave the reader, so a scan without payload moves no payload. split_bytes
    is the part of a file that one task reads, and small files share a task; the rows do not
    depend on it. (A payload that
    itself holds an uncompressible archive file could be taken for records if a split or
    damage falls into it; a split_bytes beyond the file's size avoids the former.)
    """
    spark.dataSource.register(ArchiveFiles)
    options = {"path": root, "columns": ",".join(columns), "types": ",".join(types), "split_bytes": str(split_bytes)}
    return spark.read.format("warc-archive").options(**options).load()


def read_warc(spark: SparkSession, root: str, types: Sequence[str] = ("response",), split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Archive files as one row per record of the given WARC types (all if empty), damaged ones marked by error.

    Columns: record_id, warc_filename, url, warc_date, status, record_headers and http_headers
    (maps), payload and error.
    """
    raw = read_archives(spark, root, [c for c in ARCHIVE_SCHEMA.names if c != "payload_digest"], types, split_bytes)
    headers, http = R.header_map(F.col("record_headers")), R.header_map(F.col("http_headers"))
    return raw.withColumns({"record_headers": headers, "http_headers": http}).select(
        "record_id",
        "warc_filename",
        R.header_value(F.col("record_headers"), "WARC-Target-URI").alias("url"),
        R.warc_timestamp(R.header_value(F.col("record_headers"), "WARC-Date")).alias("warc_date"),
        R.status_code(F.col("http_status_line"), F.col("warc_type")).alias("status"),
        "record_headers",
        "http_headers",
        "payload",
        "error",
    )


# ------------------------------------------------------------------ single records


def _fetched(file, spots: Sequence[tuple[int, int]], name: str) -> Iterator[dict]:
    """A row for each of the rising (offset, length) spots of a file; error is 'missing' where no record begins."""
    size = file.size()
    for span in M.joined_ranges(spots, GAP, RANGE):
        start, end = min(span.start, size), min(span.end, size)
        data, last = file.read_at(end - start, start), None
        for number in span.pointers:
            offset, length = spots[number]
            if last is None or last[0] != spots[number]:
                member = M.member_at(data[offset - span.start : offset - span.start + length], offset)
                missing = {"warc_filename": name, "warc_record_offset": offset, "warc_record_length": length, "payload": b"", "error": "missing"}
                last = spots[number], M.record_row(member, name) if member else missing
            yield last[1]


def fetch_records(rows: DataFrame, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """For each index row, its columns keep and the record it points at, as columns of ARCHIVE_SCHEMA.

    rows needs warc_filename, warc_record_offset and warc_record_length. Repeated rows stay,
    and a record is read once for neighbouring rows. error is 'missing' where there is no such
    file or no record begins at the offset, also for a null pointer. Many rows that point at
    one record are spread over several tasks. keep must not name columns of ARCHIVE_SCHEMA.
    """
    clashing = set(keep) & set(ARCHIVE_SCHEMA.names)
    if clashing:
        raise ValueError(f"columns that the records have too: {sorted(clashing)}")
    offset, length = (F.col(c).cast("long") for c in POINTER[1:])
    sound = F.coalesce((offset >= 0) & (length > 0) & F.col("warc_filename").isNotNull(), F.lit(False))
    pointers = stored(
        rows.select(
            *keep,
            F.when(sound, F.col("warc_filename")).otherwise("").alias("warc_filename"),
            F.when(sound, offset).otherwise(0).alias("warc_record_offset"),
            F.when(sound, length).otherwise(0).alias("warc_record_length"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "pointers",
    )
    total = pointers.agg(F.sum("warc_record_length")).first()[0] or 0
    names = [c for c in ARCHIVE_SCHEMA.names if c != "payload_digest"]
    schema = T.StructType([*(pointers.schema[c] for c in keep), *(ARCHIVE_SCHEMA[c] for c in names)])
    record_schema = to_arrow_schema(T.StructType([ARCHIVE_SCHEMA[c] for c in names]))
    kept = list(keep)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _folder(root)
        for batch in batches:
            files, at = batch.column("warc_filename").to_pylist(), 0
            spots = list(zip(*(batch.column(c).to_pylist() for c in POINTER[1:])))
            for name, group in groupby(files):
                end = at + len(list(group))
                try:
                    file = fs.open_input_file(f"{base}/{name}") if name else pa.BufferReader(b"")
                except FileNotFoundError:
                    file = pa.BufferReader(b"")
                with file:
                    for records in _batches(_fetched(file, spots[at:end], name), record_schema):
                        own = batch.slice(at, len(records)).select(kept)
                        yield pa.RecordBatch.from_arrays([*own.columns, *records.columns], names=[*kept, *names])
                        at += len(records)

    dealt = pointers.repartitionByRange(max(1, -(-total // TASK_BYTES)), *POINTER[:2], "row").sortWithinPartitions(*POINTER)
    return dealt.select(*keep, *POINTER).mapInArrow(fetch, schema)


# ------------------------------------------------------------------ writing


def write_archives(records: DataFrame, root: str) -> DataFrame:
    """Write stored records as archive files below root, one for each warc_filename, in offset order.

    Returns where each record lies now: record_id, warc_filename, source_offset (as it was),
    warc_record_offset and warc_record_length. A file appears under its name when it is
    whole, so a task that fails and runs again leaves nothing half written. A task writes
    whole files one after the other and holds one record at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _folder(root)
        rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        for name, group in groupby(rows, lambda row: row["warc_filename"]):
            path = f"{base}/{name}"
            fs.create_dir(path.rpartition("/")[0], recursive=True)
            unfinished, written, at = f"{path}.{uuid.uuid4().hex}", [], 0
            with fs.open_output_stream(unfinished, compression=None) as out:
                for row in group:
                    data = M.record_member(row)
                    out.write(data)
                    written.append((row["record_id"], name, row["warc_record_offset"], at, len(data)))
                    at += len(data)
            fs.move(unfinished, path)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*written)], names=["record_id", "warc_filename", "source_offset", *POINTER[1:]])

    by_file = records.select(*RECORD_SCHEMA.names).repartition("warc_filename").sortWithinPartitions(*POINTER[:2])
    places = "record_id string, warc_filename string, source_offset long, warc_record_offset long, warc_record_length long"
    return stored(by_file.mapInArrow(write, places), "archive-places")
