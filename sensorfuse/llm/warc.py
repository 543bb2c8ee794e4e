"""Write web archives, make them seekable, and read them in parallel.

An archive gzipped as a single stream is not splittable: one task must read it from the start. ``normalise_archives``
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of member offsets.
``read_records`` then has random access to the records and can split even a single archive across many tasks.

Tasks stream the files directly through Arrow's file systems, so no archive is ever held in memory or shuffled.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from io import BufferedReader, BytesIO
from itertools import chain, count, groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorfuse.llm.frames import left_join_replacing_columns, text_bytes
from sensorfuse.llm.warc_format import (
    RECORD_END,
    create_file,
    open_file,
    build_page_record,
    parse_fields,
    read_block,
    read_header,
)
from sensorfuse.sources.folders import Location
from sensorfuse.sources.scratch import materialize

GZIP_MAGIC, GZIP_WINDOW = b"\x1f\x8b", 31
ARCHIVE_SCHEMA = "archive string, records long"
NORMALISED_ARCHIVE_SCHEMA = "source string, archive string, records long, error string"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, target_uri string"
RECORD_SCHEMA = "archive string, offset long, fields map<string, string>, http_fields map<string, string>, payload binary"
BATCH_BYTES = 8 << 20
# URI schemes that Arrow has a client for. Arrow takes its credentials from the executors, not from the Spark session.
EXECUTOR_URI_SCHEMES = ("abfs", "abfss", "file", "gs", "hdfs", "s3", "s3a", "s3n")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def resolve_executor_uri(folder: Location) -> str:
    """Return the folder's fully qualified URI for executors. Raise ``ValueError`` if Arrow cannot access its scheme."""
    uri = folder.uri()
    if uri.getScheme() not in EXECUTOR_URI_SCHEMES:
        raise ValueError(
            f"tasks cannot stream archives at {folder.path}; give an address of {', '.join(EXECUTOR_URI_SCHEMES)}"
        )
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def _prepare_output_dir(spark: SparkSession, path: str) -> str:
    folder = Location(spark, path)
    uri = resolve_executor_uri(folder)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    return uri


def write_archives(
    pages: DataFrame,
    folder: str,
    capture_date: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row to single-stream gzip archives in an empty folder, and return one row per archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id stores the payload and
    the others become revisit records. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``.
    Duplicate rows produce duplicate records. A row with a null id can be a revisit record but never the target of one.
    The writer rolls over to a new archive after ``archive_bytes`` uncompressed bytes.
    """
    root = _prepare_output_dir(pages.sparkSession, folder)
    schema = _arrow_schema(ARCHIVE_SCHEMA)
    payload = text_bytes(html_col)
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    # Find duplicates from digests alone, joining materialised tables so that Spark can split skewed partitions.
    # Payloads are partitioned evenly, by id.
    digests = materialize(
        rows.where(F.col("size") >= min_revisit_bytes).select("id", "digest").distinct()
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicate_digests = materialize(digest_counts.where("n > 1"))
    join_key = F.struct("id", "digest")
    revisits = digests.join(duplicate_digests, "digest").where(
        ~F.col("id").eqNullSafe(F.col("refers_to"))
    )
    records = left_join_replacing_columns(
        rows, join_key, revisits.select(join_key.alias("key"), "refers_to")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (build_page_record(*row, capture_date) for row in _iter_rows(batches))
        for file_idx, first_record in zip(count(), encoded):
            path = f"{root}/pages-{TaskContext.get().partitionId():05d}-{file_idx:03d}.warc.gz"
            n_records = 0
            with create_file(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                for record in chain([first_record], encoded):
                    stream.write(record)
                    n_records += 1
                    if stream.tell() >= archive_bytes:
                        break
            yield _to_record_batch([(path, n_records)], schema)

    sorted_records = records.sortWithinPartitions("id", "digest", "url").select(
        *rows.columns, "refers_to"
    )
    return materialize(sorted_records.mapInArrow(write_partition, ARCHIVE_SCHEMA))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's WARC files, gzipped or not, with their paths in an ``archive`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(F.col("path").alias("archive"))


def _recompress_records(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[dict]:
    """Copy each record unchanged into its own gzip member and yield its index entry."""
    while header := read_header(source):
        fields = parse_fields(header)
        offset = target.tell()
        compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
        try:
            for chunk in chain([header], read_block(source, fields), [RECORD_END]):
                target.write(compressor.compress(chunk))
        finally:
            target.write(compressor.flush())
        yield {
            "offset": offset,
            "length": target.tell() - offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
        }


def _normalise_archive(
    source: str, root: str, level: int
) -> tuple[str, str, int, str | None]:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    path = f"{root}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    n_records = 0
    error = None
    # The index is closed after the archive, so an archive that has an index is complete.
    with open_file(source) as file, create_file(f"{path}.idx") as index, create_file(
        path
    ) as target:
        is_gzipped = file.read(2) == GZIP_MAGIC
        file.seek(0)
        stream = gzip.GzipFile(fileobj=file) if is_gzipped else BufferedReader(file)
        try:
            for entry in _recompress_records(stream, target, level):
                index.write(
                    json.dumps({"archive": path.rpartition("/")[2], **entry}).encode()
                    + b"\n"
                )
                n_records += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            error = str(exc)
    return source, path, n_records, error


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the files listed in the ``archive`` column into an empty folder, with one gzip member per record.

    Each output gets a sidecar ``<name>.idx`` with one JSON line per record. Sources may be single-stream gzip,
    multi-member gzip or uncompressed. For a corrupt source, the records before the corruption are kept, its result row
    has an ``error``, and any truncated record is omitted from the index. Null and duplicate paths are ignored.
    """
    root = _prepare_output_dir(archives.sparkSession, folder)
    schema = _arrow_schema(NORMALISED_ARCHIVE_SCHEMA)
    sources = archives.select("archive").dropna().distinct()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch([_normalise_archive(source, root, level)], schema)
            for (source,) in _iter_rows(batches)
        )

    # Use as many partitions as files: each row is a whole file's work, which Spark cannot infer from the row size.
    return materialize(
        sources.repartition(max(sources.count(), 1)).mapInArrow(
            normalise_partition, NORMALISED_ARCHIVE_SCHEMA
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives. Filter the result to choose the records to read."""
    entries = (
        spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.idx").json(folder)
    )
    return entries.withColumn(
        "archive",
        F.concat(F.lit(f"{resolve_executor_uri(Location(spark, folder))}/"), "archive"),
    )


def _parse_member(member: bytes) -> tuple[dict, dict, bytes]:
    stream = BytesIO(zlib.decompress(member, GZIP_WINDOW))
    fields = parse_fields(read_header(stream))
    block = b"".join(read_block(stream, fields))
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, _, payload = block.partition(RECORD_END)
    return fields, parse_fields(http_header), payload


def read_records(index: DataFrame, span_bytes: int = 4 << 20) -> DataFrame:
    """Read the WARC ``fields``, ``http_fields`` and ``payload`` of each record referenced by the index.

    Field names are lowercased. Records in the same ``span_bytes`` range of an archive are read by the same task.
    """
    schema = _arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, entries in groupby(_iter_rows(batches), lambda entry: entry[0]):
            records, buffered_bytes = [], 0
            with open_file(archive) as file:
                for _, offset, length in entries:
                    records.append(
                        (archive, offset, *_parse_member(file.read_at(length, offset)))
                    )
                    buffered_bytes += len(records[-1][-1]) + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield _to_record_batch(records, schema)
                        records, buffered_bytes = [], 0
            yield _to_record_batch(records, schema)

    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = index.select("archive", "offset", "length").dropna()
    partitioned = entries.repartition(
        n_partitions, "archive", F.floor(F.col("offset") / span_bytes)
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )
