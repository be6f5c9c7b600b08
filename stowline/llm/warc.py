"""Read and write web archives (WARC 1.1) with an index built at write time.

Each record is a separate gzip member, and the index stores its file path, offset, length, URL and digest. To
read, select index rows with any filter or join. Their byte ranges are sorted and nearby ranges are coalesced
into a single read, so archives never need a full scan.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructField, StructType

from stowline.llm.batches import CHUNK_BYTES, null_to_empty
from stowline.llm.shards import open_for_reading, read_range, write_shards
from stowline.operators.lookup import lookup_join
from stowline.operators.ranking import first_per_key

ARCHIVE_BYTES = 256 * 1024 * 1024

# Reading through a gap of up to this many bytes is cheaper than issuing another storage request.
MAX_GAP_BYTES = 256 * 1024
MAX_READ_BYTES = 8 * 1024 * 1024

# Maps column names to WARC header names. WARC-Page-ID is a custom extension.
_HEADER_NAMES = {
    "page_id": "WARC-Page-ID",
    "url": "WARC-Target-URI",
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_METADATA_FIELDS = {
    name: pa.int64() if name == "page_id" else pa.string() for name in _HEADER_NAMES
}
_LOCATION_FIELDS = {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS | _LOCATION_FIELDS)
_RECORD_TYPE = pa.struct(_METADATA_FIELDS | {"payload": pa.binary()})

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS


def write_archives(
    pages_df: DataFrame,
    base_path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) under a new `base_path` and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID, then URL,
    becomes a response record, and the rest become revisit records that reference it and have no payload. Null
    IDs sort lowest, and rows that match on all three columns produce identical records. Null HTML is stored as
    an empty payload, and payloads are never truncated. A null URL is stored as about:blank, and invalid URL
    characters are percent-encoded. Empty input produces no archives and an empty index. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(**row.as_py(), date=date)
            for batch in batches
            for row in batch.to_struct_array()
        )
        for path, entries in write_shards(
            records, f"{base_path}/archives", ".warc.gz", archive_bytes
        ):
            index_rows = [
                row | {"path": path, "offset": offset, "length": length}
                for row, offset, length in entries
            ]
            yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)

    page = F.struct(F.col("page_id").cast("long").alias("page_id"), "url")
    payloads_df = pages_df.select(
        page.alias("page"), null_to_empty("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals_df = (
        payloads_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = lookup_join(payloads_df, originals_df, ["content"]).drop("content")
    joined_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{base_path}/index")
    return read_index(pages_df.sparkSession, base_path)


def read_index(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the archive index that `write_archives` wrote under `base_path`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{base_path}/index"
    )


def read_records(selected_df: DataFrame) -> DataFrame:
    """Read the record at each `path`, `offset` and `length`, returning its archived metadata and `payload`.

    Revisit records have a null payload. Duplicate input rows produce duplicate output rows, and rows with a
    null location field are skipped. A corrupt record fails the job.
    """
    return _with_records(
        selected_df.select(*_LOCATION_FIELDS, _archive_segment_key())
    ).select("record.*")


def read_pages(selected_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Read `page_id`, `url` and `html` for the selected index rows, resolving revisits to their response payloads.

    Revisits are partitioned by their own location, so a heavily duplicated payload does not cause task skew.
    """
    responses_df = index_df.where("record_type = 'response'").select(
        "record_id", *_LOCATION_FIELDS
    )
    requested_df = selected_df.select(
        "page_id",
        "url",
        F.coalesce("refers_to", "record_id").alias("record_id"),
        _archive_segment_key(),
    )
    located_df = lookup_join(
        requested_df,
        first_per_key(responses_df, ["record_id"], list(_LOCATION_FIELDS)),
        ["record_id"],
        "inner",
    )
    return _with_records(located_df).select(
        "page_id", "url", F.col("record.payload").cast("string").alias("html")
    )


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest in WARC format: 32 uppercase base32 characters."""

    def hex_to_base32(sha1: Column) -> Column:
        groups = [
            F.lpad(F.conv(F.substring(sha1, 1 + start, 10), 16, 32), 8, "0")
            for start in range(0, 40, 10)
        ]
        return F.translate(
            F.concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def coalesce_ranges(
    ranges: Sequence[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[tuple[int, int, Sequence[tuple[int, int]]]]:
    """Merge sorted (offset, length) ranges into fewer reads, yielding (start, end, covered ranges) for each."""
    first_index = start = end = 0
    for index, (offset, length) in enumerate(ranges):
        if index == 0 or offset - end > max_gap or offset + length - start > max_read:
            if index:
                yield start, end, ranges[first_index:index]
            first_index, start, end = index, offset, offset
        end = max(end, offset + length)
    if ranges:
        yield start, end, ranges[first_index:]


def _archive_segment_key() -> Column:
    """Return a partition key for the fixed-size archive segment (`MAX_READ_BYTES`) that an index row points to."""
    return F.xxhash64("path", F.expr(f"offset div {MAX_READ_BYTES}")).alias("stretch")


def _with_records(df: DataFrame) -> DataFrame:
    """Add the `record` stored at each row's location, partitioning reads by archive segment (`stretch`)."""

    def attach_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_bytes = [], 0
            for num_read, record in enumerate(_fetch(batch), 1):
                buffer.append(record)
                buffer_bytes += len(record["payload"] or b"")
                if buffer_bytes >= CHUNK_BYTES or num_read == len(batch):
                    yield batch[num_read - len(buffer) : num_read].append_column(
                        "record", pa.array(buffer, _RECORD_TYPE)
                    )
                    buffer, buffer_bytes = [], 0

    located_df = df.dropna(subset=list(_LOCATION_FIELDS))
    # An explicit count stops Spark from coalescing partitions, which look small until their records are fetched.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        located_df.repartition(num_partitions, "stretch")
        .sortWithinPartitions("path", "offset")
        .drop("stretch")
    )
    schema = StructType(
        [*sorted_df.schema, StructField("record", from_arrow_type(_RECORD_TYPE))]
    )
    return sorted_df.mapInArrow(attach_records, schema)


def _fetch(locations: pa.RecordBatch) -> Iterator[dict]:
    for path, file_locations in groupby(
        locations.select(list(_LOCATION_FIELDS)).to_pylist(), lambda loc: loc["path"]
    ):
        with open_for_reading(path) as file:
            for start, end, ranges in coalesce_ranges(
                [(loc["offset"], loc["length"]) for loc in file_locations]
            ):
                data = memoryview(read_range(file, start, end - start))
                for (offset, length), duplicates in groupby(ranges):
                    try:
                        record = _parse_record(
                            zlib.decompress(
                                data[offset - start : offset - start + length], _GZIP
                            )
                        )
                    except (zlib.error, ValueError, KeyError) as error:
                        raise ValueError(
                            f"Damaged record at byte {offset} of {path}: {error}"
                        ) from error
                    yield from (record for _ in duplicates)


def _parse_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    row = {name: headers.get(header.lower()) for name, header in _HEADER_NAMES.items()}
    block = body[: int(headers["content-length"])]
    payload = (
        block.partition(_BLANK_LINE)[2] if row["record_type"] == "response" else None
    )
    if not version.startswith("WARC/") or (
        payload is not None and _digest(payload) != row["payload_digest"]
    ):
        raise ValueError("no WARC record with the payload that its digest names")
    return row | {
        "page_id": None if row["page_id"] is None else int(row["page_id"]),
        "payload": payload,
    }


def _build_page_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> tuple[dict, bytes]:
    """Build a page's index row (without location fields) and its compressed WARC record."""
    digest = _digest(payload)
    is_revisit = original not in (None, page)

    def make_record_id(source_page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((source_page['url'], source_page['page_id'], digest, date))).urn}>"

    row = {
        "page_id": page["page_id"],
        "url": _target_uri(page["url"]),
        "record_type": "revisit" if is_revisit else "response",
        "record_id": make_record_id(page),
        "refers_to": make_record_id(original) if is_revisit else None,
        "payload_digest": digest,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        _HEADER_NAMES[name]: value for name, value in row.items() if value is not None
    } | {"WARC-Date": date}
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return row, zlib.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE, wbits=_GZIP
    )


def _format_headers(first_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *[f"{name}: {value}" for name, value in headers.items()]]
        ).encode()
        + _BLANK_LINE
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_PUNCTUATION) if url else "about:blank"


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
