"""WARC I/O: a writer that deduplicates payloads and a reader that reassembles segmented records.

Both use Spark's built-in file readers and writers, so archives can be stored on any file system that Spark
supports and task retries do not produce duplicate records.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceband.llm.rows import content_hash
from priceband.llm.tables import Store, scratch_tables, materialize
from priceband.llm.warc_format import (
    format_digest,
    format_record,
    format_response,
    parse_payload,
    parse_records,
    split_chunks,
)
from priceband.operators.joins import Lookup
from priceband.storage import glob, releasing_shuffles, rename

# The standard WARC profile for a revisit record whose payload is unchanged.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_BOUNDARY = "\r\n\r\nWARC/"
_RECORD_SCHEMA = "fields map<string, string>, n_segments int, status string, payload binary, payload_digest string"
_ORIGIN_ID_EXPR = "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id'])"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")

# A gzip member ends with its uncompressed size, so its last byte is zero if that size is below 16 MiB.
_MEMBER_BYTES = 8 << 20

# Number of rows that a task converts to Python objects at a time.
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class FramingConfig:
    """Settings for serializing pages as WARC records.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. Blocks larger than ``segment_bytes`` are
    split into continuation records. Payloads larger than ``chunk_bytes`` use HTTP chunked encoding with that size.
    """

    min_revisit_bytes: int = 0
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    gzip_level: int = 1


def write_warc(
    pages: DataFrame,
    path: str,
    config: FramingConfig = FramingConfig(),
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in the new directory ``path``, each as its own gzip member.

    Among rows with identical payloads, the one with the largest id is written as a response and the rest as revisits
    of it. Null ids sort first, ties go to the URL that sorts last, and only one of any duplicate rows is the response.
    A null payload is written as empty and a null URL as ``about:blank``. Spaces and control characters in ids and
    URLs are percent-encoded. The id is stored in the ``WARC-Page-ID`` field. ``date`` defaults to the current time.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    df = pages.select(
        page, F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    ).toDF("page", "payload")
    is_dedup_eligible = F.length("payload") >= config.min_revisit_bytes
    dedup_key = content_hash("payload", F.when(~is_dedup_eligible, F.to_json("page")))
    df = df.withColumns({"shared": is_dedup_eligible, "group": dedup_key})

    def compress(captures: Iterable[dict]) -> Iterator[tuple]:
        for capture in captures:
            members = [
                chunk
                for record in _format_capture_records(capture, timestamp, config)
                for chunk in split_chunks(record, _MEMBER_BYTES)
            ]
            yield (
                b"".join(
                    zlib.compress(member, config.gzip_level, wbits=31)
                    for member in members
                )[:-1],
            )

    with scratch_tables(spark, "warc") as store, releasing_shuffles(spark):
        captures = _select_responses(df).unionByName(
            _select_revisits(df, store), allowMissingColumns=True
        )
        # The text writer copies bytes verbatim, and its line separator restores the zero byte stripped from each row.
        _map_rows(captures, compress, "value binary").selectExpr(
            "string(value)"
        ).write.text(path, lineSep="\0")
    for file in glob(spark, f"{path}/part-*.txt"):
        rename(spark, file, f"{file.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under ``path``, returning one row per logical record.

    Segments are grouped across files by origin record id and concatenated in segment number order. Only segmented
    records are shuffled. For HTTP blocks, ``payload`` is the body with chunked encoding removed; for other blocks it
    is the block itself. Compressed files are streamed, while uncompressed files are loaded fully into memory.

    ``status`` is ``ok``, ``wrong_digest``, or one of the following with a null payload: ``truncated``,
    ``missing_segment``, ``conflicting_segments``, ``wrong_length`` or ``broken_http``. Segments are deduplicated.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    compressed = reader.text(path, lineSep=_RECORD_BOUNDARY, pathGlobFilter="*.warc.gz")
    uncompressed = reader.load(path, "binaryFile", pathGlobFilter="*.warc")
    content = compressed.selectExpr(
        "_metadata.file_path AS path", "binary(value) AS content"
    )
    content = content.union(uncompressed.select("path", "content"))

    def decode_unsegmented(rows: Iterable[dict]) -> Iterator[tuple]:
        return (
            _decode_record(fields, block)
            for fields, block in _parse_file_chunks(rows)
            if "warc-segment-number" not in fields
        )

    def extract_segments(rows: Iterable[dict]) -> Iterator[tuple]:
        return (
            record
            for record in _parse_file_chunks(rows)
            if "warc-segment-number" in record[0]
        )

    def decode_reassembled(rows: Iterable[dict]) -> Iterator[tuple]:
        return (
            _decode_record(
                dict(row["fields"]), row["block"], row["n_segments"], row["fault"]
            )
            for row in rows
        )

    reassembled = _reassemble_segments(
        _map_rows(content, extract_segments, "fields map<string, string>, block binary")
    )
    records = _map_rows(content, decode_unsegmented, _RECORD_SCHEMA).union(
        _map_rows(reassembled, decode_reassembled, _RECORD_SCHEMA)
    )
    return records.selectExpr(
        f"{_ORIGIN_ID_EXPR} AS record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        "fields['warc-page-id'] AS page_id",
        "*",
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_warc`` output, with the size and digest of their full payloads.

    A revisit inherits both from the response it references, and its ``refers_to`` is that response's ``page_id``.
    If the response is missing or has no payload, the size and digest are null and the status is ``unresolved``.
    """
    captures = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "page_id",
        "url",
        "record_type",
        "status",
        "record_id",
        "fields['warc-refers-to'] AS target",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
    )
    captures = materialize(captures, "captures")
    responses, revisits = (
        captures.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "record_id AS target", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    originals = originals.join(
        revisits.select("target").distinct(), "target"
    ).dropDuplicates(["target"])
    resolved = Lookup.of(originals, ["target"]).attach(
        revisits.drop("payload_bytes", "payload_digest"), "record_id"
    )
    resolved = resolved.withColumn(
        "status", F.expr("if(payload_digest IS NULL, 'unresolved', status)")
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("target")


def _map_rows(
    df: DataFrame, convert: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``convert``, in small batches because individual rows may be large."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[offset : offset + _ROWS_PER_BATCH]
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for rows in batched(
            convert(row for batch_slice in slices for row in batch_slice.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(convert_batches, schema)


def _capture_key(page_col: str, copy_expr: str):
    return content_hash(
        "group", f"{page_col}.id", f"{page_col}.url", F.expr(f"bigint({copy_expr})")
    )


def _select_responses(df: DataFrame) -> DataFrame:
    agg_exprs = [
        F.max("page").alias("page"),
        F.first("payload").alias("payload"),
        F.count("*").alias("count"),
    ]
    groups = df.groupBy("group", "shared").agg(*agg_exprs)
    exploded = groups.withColumn(
        "copy", F.expr("explode(sequence(0, if(shared, 0, count - 1)))")
    )
    return exploded.select(_capture_key("page", "copy").alias("key"), "page", "payload")


def _select_revisits(df: DataFrame, store: Store) -> DataFrame:
    page_counts = store(
        df.where("shared")
        .groupBy("group", "page", F.unhex(F.sha1("payload")).alias("sha1"))
        .count()
    )
    duplicate_groups = (
        page_counts.groupBy("group")
        .agg(F.max("page").alias("last"), F.sum("count").alias("n"))
        .where("n > 1")
    )
    originals = Lookup.of(
        duplicate_groups.select("group", _capture_key("last", "0").alias("original")),
        ["group"],
    )
    exploded = originals.attach(page_counts, "page").withColumn(
        "copy", F.expr("explode(sequence(0, count - 1))")
    )
    return exploded.select(
        _capture_key("page", "copy").alias("key"), "page", "sha1", "original"
    ).where("key != original")


def _format_capture_records(
    capture: dict, date: str, config: FramingConfig
) -> Iterator[bytes]:
    """Serialize a capture as either a revisit record or a response record followed by any continuation records."""

    def make_record_id(key: bytes, segment_number: int = 1) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.UUID(bytes=key), f'{date} {segment_number}')}>"
        )

    def escape(value: object) -> str | None:
        return (
            None
            if value is None
            else _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), str(value))
        )

    page = capture["page"]
    origin_id = make_record_id(capture["key"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": escape(page["url"] or "about:blank"),
    }
    origin_fields = {
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Page-ID": escape(page["id"]),
    }
    origin_fields["WARC-Payload-Digest"] = format_digest(
        capture["sha1"] or hashlib.sha1(capture["payload"]).digest()
    )
    if capture["original"]:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(capture["original"]),
        }
        yield format_record(
            {"WARC-Type": "revisit", **origin_fields, **revisit_fields}, b""
        )
        return

    block = format_response(capture["payload"], config.chunk_bytes)
    first_segment, *continuations = split_chunks(block, config.segment_bytes)
    origin_fields |= {
        "Content-Type": "application/http;msgtype=response",
        "WARC-Segment-Number": 1 if continuations else None,
    }
    yield format_record({"WARC-Type": "response", **origin_fields}, first_segment)
    for segment_number, segment in enumerate(continuations, 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(capture["key"], segment_number),
            **common_fields,
        }
        fields |= {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
        }
        yield format_record(
            fields
            | {
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number > len(continuations) else None
                )
            },
            segment,
        )


def _parse_file_chunks(
    rows: Iterable[dict],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Parse records from file chunks, which must arrive in order. A delimiter inside a block does not end a record."""
    for _, chunks in groupby(rows, lambda row: row["path"]):
        yield from parse_records(
            bool(i) * _RECORD_BOUNDARY.encode() + row["content"]
            for i, row in enumerate(chunks)
        )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return each origin's first-segment ``fields``, concatenated ``block``, and a ``fault`` if validation fails."""
    segments = segments.selectExpr(
        f"coalesce({_ORIGIN_ID_EXPR}, sha1(block)) AS origin",
        "try_cast(fields['warc-segment-number'] AS int) AS number",
        "try_cast(fields['warc-segment-total-length'] AS long) AS total",
        "xxhash64(block) AS checksum",
        "block",
        "map_entries(fields) AS fields",
    )
    by_origin = segments.dropDuplicates(["origin", "number", "checksum"]).groupBy(
        "origin"
    )
    by_origin = by_origin.agg(
        F.sort_array(
            F.collect_list(F.struct("number", "total", "block", "fields"))
        ).alias("parts")
    )
    by_origin = by_origin.selectExpr(
        "parts",
        "element_at(parts, -1).total AS total",
        "binary(concat_ws('', transform(parts, part -> string(part.block)))) AS block",
    )
    fault_expr = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
        WHEN exists(parts, part -> part.block IS NULL) THEN 'truncated'
        WHEN parts.number != sequence(1, size(parts)) OR total IS NULL THEN 'missing_segment'
        WHEN length(block) != total THEN 'wrong_length'
    END AS fault"""
    fields_expr = "map_from_entries(parts[0].fields) AS fields"
    return by_origin.selectExpr(
        fields_expr, "block", "size(parts) AS n_segments", fault_expr
    )


def _decode_record(
    fields: dict[str, str],
    block: bytes | None,
    n_segments: int = 1,
    fault: str | None = None,
) -> tuple:
    if fault or block is None:
        return fields, n_segments, fault or "truncated", None, None
    if fields.get("warc-type") == "revisit":
        return fields, n_segments, "ok", None, None
    payload = (
        parse_payload(block)
        if fields.get("content-type", "").lower().startswith("application/http")
        else block
    )
    if payload is None:
        return fields, n_segments, "broken_http", None, None
    sha1 = hashlib.sha1(payload).digest()
    digest = format_digest(sha1)
    expected_digest = fields.get("warc-payload-digest", "").lower()
    is_mismatch = expected_digest.startswith("sha1:") and expected_digest not in (
        digest.lower(),
        f"sha1:{sha1.hex()}",
    )
    return (
        fields,
        n_segments,
        "wrong_digest" if is_mismatch else "ok",
        payload,
        digest.removeprefix("sha1:"),
    )
