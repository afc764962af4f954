"""Write web pages to compressed WARC archives, and read archives of any size in parallel.

Tasks open the files with ``pyarrow.fs``, so a folder must be a path shared by all executors, an HDFS URI or an
object store URI.
"""

import base64
import re
import uuid
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.corpus import NULL_ID_SENTINEL, checkpoint_and_cleanup, to_utf8
from basketloom.llm.kernels.batches import Batches, split_batches
from basketloom.llm.kernels.warc_format import Archive, Record, encode_record

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]")
_BATCH_BYTES = 2**22


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record for each row of ``(page_id, url, html)``, and return ``(path, n_bytes)`` of the new files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a ``response`` and the others as ``revisit`` records that refer to it. The id is stored in the ``WARC-Page-ID``
    header. ``captured_at`` defaults to now, and ``level`` is the gzip compression level. Files are written atomically,
    and a retried task overwrites its own file.

    A null ``html`` becomes an empty payload, and the header for a null id or URL is omitted. Null ids sort last and
    ties are broken by URL. Duplicate rows produce identical records. Whitespace and control characters in a URL are
    percent-encoded. Empty input produces no files. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4().hex

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        task, (fs, fs_path) = TaskContext.get(), _resolve_filesystem(folder)
        filename = f"{run_id}-{task.partitionId():05d}.warc.gz"
        temp_path = f"{fs_path}/.{filename}.{task.taskAttemptId()}"
        fs.create_dir(fs_path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            n_bytes = sum(
                file.write(_encode_page_record(row, date, level))
                for row in chain([first_row], rows)
            )
        fs.move(temp_path, f"{fs_path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder.rstrip('/')}/{filename}"], "n_bytes": [n_bytes]}
        )

    page = F.struct(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        "url",
    ).alias("page")
    hashed_pages = pages.select(page, to_utf8("html")).withColumn(
        "digest", F.unhex(F.sha1("utf8"))
    )
    by_digest = hashed_pages.filter(F.length("utf8") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(F.min("page").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = F.col("original") < F.col("page")
    records = hashed_pages.join(
        checkpoint_and_cleanup(originals), "digest", "left"
    ).select(
        F.nullif("page.id", F.lit(NULL_ID_SENTINEL)).alias("page_id"),
        "page.url",
        "digest",
        F.length("utf8").alias("n_bytes"),
        _record_id("page").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("original_id"),
        F.when(is_revisit, F.col("original.url")).alias("original_url"),
        F.when(is_revisit, b"").otherwise(F.col("utf8")).alias("utf8"),
    )
    return checkpoint_and_cleanup(
        records.mapInArrow(write_partition, "path string, n_bytes long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc.gz`` files in a folder as ``(path, n_bytes)``."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path", F.col("length").alias("n_bytes"))


def read_archives(files: DataFrame, split_bytes: int = 2**23) -> DataFrame:
    """Return ``(path, offset, headers, payload)`` for every record in the files listed as ``(path, n_bytes)``.

    Files are split into byte ranges of ``split_bytes``; no index is needed. Each task scans its range for the gzip
    magic bytes, validates each candidate by decoding it, and reads the records that start inside the range. Header
    names are lowercased. An empty file yields no records; a corrupt one raises an error to prevent silent data loss.
    """

    def read_ranges(batches: Batches) -> Batches:
        for path, start, end in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            fs, fs_path = _resolve_filesystem(path)
            with fs.open_input_file(fs_path) as file:
                buffer, n_bytes = [], 0
                for record in Archive(file, path).records(start, end):
                    buffer.append(record)
                    n_bytes += len(record.block) + record.end - record.start
                    if n_bytes >= _BATCH_BYTES:
                        yield _to_record_batch(path, buffer)
                        buffer, n_bytes = [], 0
                yield _to_record_batch(path, buffer)

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(split_bytes))
    ).alias("start")
    ranges = files.filter("n_bytes > 0").select("path", "n_bytes", start_offsets)
    ranges = ranges.select(
        "path", "start", F.least(F.col("start") + split_bytes, "n_bytes").alias("end")
    )
    repartitioned = ranges.repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned.mapInArrow(
        read_ranges,
        "path string, offset long, headers map<string, string>, payload binary",
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each response and revisit.

    The size and base32 SHA-1 are computed from the payload as read. A revisit takes both, along with ``refers_to``,
    from the response it refers to; they are null if that response is missing from ``records``.
    """

    def encode_base32(digests: pa.Array) -> pa.Array:
        return pa.array(
            [base64.b32encode(digest) for digest in digests.to_pylist()], pa.string()
        )

    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    captures = records.filter(headers["warc-type"].isin("response", "revisit")).select(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        F.when(is_revisit, headers["warc-refers-to"])
        .otherwise(headers["warc-record-id"])
        .alias("response_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.unhex(F.sha1("payload")).alias("digest"),
    )
    captures = checkpoint_and_cleanup(captures)
    responses = captures.filter("record_type = 'response'").dropDuplicates(
        ["response_id"]
    )
    digest = F.arrow_udf(encode_base32, "string")("digest").alias("payload_digest")
    responses = checkpoint_and_cleanup(
        responses.select(
            "response_id", F.col("page_id").alias("original"), "payload_bytes", digest
        )
    )
    resolved = captures.select("page_id", "record_type", "response_id").join(
        responses, "response_id", "left"
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _record_id(page_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id before the response is written."""
    md5_hex = F.md5(F.to_json(F.struct(F.col(page_col).alias("page"), "digest")))
    return F.regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["original_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["original_id"],
            "WARC-Refers-To-Target-URI": _escape_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % page["n_bytes"] + page["utf8"], level
    )


def _escape_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _to_record_batch(path: str, records: list[Record]) -> pa.RecordBatch:
    columns = {
        "path": pa.array([path] * len(records), pa.string()),
        "offset": pa.array([record.start for record in records], pa.int64()),
        "headers": pa.array(
            [record.headers for record in records], pa.map_(pa.string(), pa.string())
        ),
        "payload": pa.array([record.payload for record in records], pa.binary()),
    }
    return pa.record_batch(columns)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
