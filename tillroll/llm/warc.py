"""Read and write indexed WARC archives.

Each record is a separate gzip member, and the writer stores its file, offset, length, URL and
digest in a Parquet index. Readers select index rows with any filter or join and fetch only those
byte ranges, coalescing nearby records into one request.

An archive folder contains ``records/*.warc.gz`` and ``index``. It may be on any file system that
both Spark and ``pyarrow.fs`` can access. Each task attempt writes uniquely named files, and only
committed attempts are indexed, so a lost executor leaves at most an orphaned file.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import operator
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll import filesystem
from tillroll.llm.batches import rebatch_by_size
from tillroll.operators.joins import skew_join
from tillroll.workspace import materialize

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("digest", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS + _LOCATION_FIELDS)
_RECORDS_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

# The profile that WARC 1.1 defines for a revisit with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_URL = "about:blank"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_WRITE_BUFFER_BYTES = 4 << 20
_REQUEST_BYTES = 4 << 20
_TASK_BYTES = 64 << 20
_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return the new index.

    The payload is the UTF-8 encoded HTML (empty if null) and has no size limit. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the lowest page id is written as a response
    and the others as revisits that refer to it. Duplicate rows produce duplicate records, and a
    row with a null id is always a response. The index stores each URL unchanged; in the record it
    is percent-encoded, or ``about:blank`` if null or empty. Other columns are ignored. Empty input
    produces an empty index.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    revisits = _find_revisits(payloads.where(F.length("payload") >= min_revisit_bytes))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = functools.partial(
        _write_files, folder=folder, date=date, file_bytes=file_bytes
    )

    filesystem.make_folder(pages.sparkSession, f"{folder}/records")
    records = skew_join(payloads, revisits, ["page_id", "digest"], "left")
    records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``digest`` (SHA-256 of the full payload), ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10
) -> DataFrame:
    """Read and parse the archive record for each index row, including its ``payload``.

    A revisit's payload is null; see ``resolve_revisits``. Records at most ``max_gap`` bytes apart
    are fetched together. Reads are partitioned into splits of a few megabytes, so many tasks can
    read one large file in parallel. A digest mismatch fails the job.
    """
    split_id = F.floor(F.col("offset") / _REQUEST_BYTES).alias("stretch")
    read = functools.partial(_read_ranges, folder=folder, max_gap=max_gap)
    # Spark would size the tasks by the index rows, which don't reflect the bytes to be read.
    total_bytes = index_rows.agg(F.sum("length")).first()[0] or 0
    tasks = max(
        total_bytes // _TASK_BYTES,
        index_rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        index_rows.select("file", split_id, "offset", "length")
        .repartition(tasks, "file", "stretch")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, from_arrow_schema(_RECORDS_SCHEMA))
    )


def resolve_revisits(
    records: DataFrame, responses: DataFrame, *columns: str
) -> DataFrame:
    """Fill ``columns`` of each revisit in ``records`` from the response it refers to.

    Only those columns are joined in, so prefer columns derived from ``payload`` to the raw bytes.
    """
    original = F.first(F.struct(*columns)).alias("_original")
    originals = (
        responses.where(F.col("record_type") == "response")
        .groupBy(F.col("page_id").alias("refers_to"), "digest")
        .agg(original)
    )
    is_revisit = F.col("record_type") == "revisit"
    resolved = skew_join(
        records.where(is_revisit), originals, ["refers_to", "digest"], "left"
    )
    resolved = resolved.withColumns(
        {name: F.col("_original")[name] for name in columns}
    )
    return records.where(~is_revisit).unionByName(resolved.drop("_original"))


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int
) -> list[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges at most ``max_gap`` bytes apart into requests."""
    requests: list[list[tuple[int, int]]] = []
    for offset, length in ranges:
        if not requests or offset - sum(requests[-1][-1]) > max_gap:
            requests.append([])
        requests[-1].append((offset, length))
    return requests


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``digest`` and ``refers_to`` per revisit, without shuffling payloads."""
    digests = materialize(pages.select("page_id", "digest"), "digests")
    min_page_id = F.min("page_id")
    originals = digests.groupBy("digest").agg(
        F.when(min_page_id < F.max("page_id"), min_page_id).alias("refers_to")
    )
    duplicates = skew_join(digests, originals.dropna(), ["digest"]).where(
        "page_id > refers_to"
    )
    return materialize(duplicates.distinct(), "revisits")


def _open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    location = urlsplit(folder)
    if location.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), f"{location.path}/records"
    return pyarrow.fs.FileSystem.from_uri(f"{folder}/records")


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _open_folder(folder)
    pending_batches = rebatch_by_size(
        batches, "payload", min(_WRITE_BUFFER_BYTES, file_bytes)
    )
    for first_batch in pending_batches:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as file:
            for batch in itertools.chain([first_batch], pending_batches):
                pages = batch.to_pylist()
                for page in pages:
                    page["record_type"] = (
                        "response" if page["refers_to"] is None else "revisit"
                    )
                    member = zlib.compress(_format_record(page, date), 3, _GZIP_WBITS)
                    page.update(file=filename, offset=file.tell(), length=len(member))
                    file.write(member)
                yield pa.RecordBatch.from_pylist(pages, _INDEX_SCHEMA)
                if file.tell() >= file_bytes:
                    break


def _read_ranges(
    batches: Iterable[pa.RecordBatch], folder: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    members = _fetch_members(batches, folder, max_gap)
    while chunk := list(itertools.islice(members, _RECORDS_PER_BATCH)):
        records = [
            _parse_record(zlib.decompress(member, _GZIP_WBITS)) for member in chunk
        ]
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _fetch_members(
    batches: Iterable[pa.RecordBatch], folder: str, max_gap: int
) -> Iterator[bytes]:
    fs, path = _open_folder(folder)
    entries = (row for batch in batches for row in batch.to_pylist())
    for (filename, _), rows in itertools.groupby(
        entries, operator.itemgetter("file", "stretch")
    ):
        ranges = ((row["offset"], row["length"]) for row in rows)
        with fs.open_input_file(f"{path}/{filename}") as file:
            for request in coalesce_ranges(ranges, max_gap):
                start = request[0][0]
                data = file.read_at(sum(request[-1]) - start, start)
                for offset, length in request:
                    yield data[offset - start : offset - start + length]


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_record(page: dict, date: str) -> bytes:
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _UNKNOWN_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["record_type"] == "response":
        block += page["payload"]
    else:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    fields["Content-Length"] = len(block)
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"record {fields['WARC-Record-ID']} does not match its digest"
            )
    page_ids = {
        name: int(value) for name, value in fields.items() if name.endswith("Page-ID")
    }
    return {
        "page_id": page_ids.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "digest": digest,
        "payload": payload,
    }
