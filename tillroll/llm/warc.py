"""Write web pages as WARC archives, and read archives back into complete payloads.

A large record is split into segments, which may end up in different files. The reader therefore
groups segments by origin id across all files, sorts them by segment number, verifies the total
length, and only then decodes the chunked transfer encoding. Unsegmented records skip that
shuffle. Corrupt data never fails a read: it produces a row with a `problem` and a null payload.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import rows_to_batches, limit_arrow_batch_size, slice_batches
from tillroll.llm.files import create, new_file_name, open_file, repartition_by_file
from tillroll.llm.inputs import deduplicate_by_id, text_or_empty
from tillroll.llm.warc_format import (
    Malformed,
    extract_http_payload,
    build_http_response,
    parse_records,
    record,
    record_id,
    segment_record,
)
from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.sources.folders import qualified_uri
from tillroll.sources.scratch import stage_as_parquet

# The standard WARC profile URI for a revisit with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = "headers map<string, string>, problem string, block binary"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class SizeThresholds:
    """Writer thresholds, in bytes, for revisits, HTTP chunking, segmentation and file rollover."""

    min_revisit_payload: int = 100
    chunk: int = 4 << 10
    segment: int = 16 << 10
    file: int = 256 << 20


def write_archives(
    pages: DataFrame, directory: str, thresholds: SizeThresholds = SizeThresholds()
) -> DataFrame:
    """Write `page_id, url, html` rows as WARC files in a new directory and return its manifest.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of `min_revisit_payload`
    bytes or more are deduplicated: the page with the lowest id is a response and the others are
    revisits of it. A null or empty URL becomes `urn:page:<id>`. Rows with a null id are dropped,
    and duplicate ids are archived once. Empty input produces no archive files.
    Extra columns are ignored regardless of their names.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    root = qualified_uri(spark, directory)
    crawl_id = uuid.uuid4().hex
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        records = chain.from_iterable(
            _build_page_records(crawl_id, now, thresholds, **row) for row in rows
        )
        for file_index, first_record in enumerate(records):
            name = new_file_name(file_index, ".warc.gz")
            with create(f"{root}/{name}") as sink:
                size = sink.write(_build_warcinfo_record(name, now))
                for n_records, data in enumerate(chain([first_record], records), 1):
                    size += sink.write(data)
                    if size >= thresholds.file:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [size]}
            )

    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = deduplicate_by_id(payloads, "page_id", "payload", "url")
    revisits = stage_as_parquet(
        _find_revisits(payloads, thresholds.min_revisit_payload), "revisits"
    )
    annotated = payloads.join(
        broadcast_if_small(revisits, revisits.count()), "page_id", "left"
    )
    annotated.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{directory}/manifest"
    )
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest written by `write_archives`: one row per archive, with its `path`."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    return files.withColumn(
        "path", F.concat(F.lit(f"{qualified_uri(spark, directory)}/"), "file")
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file matching a glob, for externally produced archives."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.col("_metadata.file_path").alias("path"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read the response and revisit records from the archives listed in the `path` column.

    The columns are `record_id, record_type, page_id, url, refers_to_id, problem, payload`. A
    revisit has a null payload; see `resolve_revisits`. SHA-256 payload digests are verified.
    """
    limit_arrow_batch_size(files.sparkSession)
    header = F.col("headers").getItem
    captures = reassemble_segments(read_records(files)).filter(
        header("warc-type").isin("response", "revisit") | F.col("problem").isNotNull()
    )
    parsed = captures.select(
        header("warc-record-id").alias("record_id"),
        header("warc-type").alias("record_type"),
        header("page-id").try_cast("long").alias("page_id"),
        header("warc-target-uri").alias("url"),
        header("warc-refers-to").alias("refers_to_id"),
        header("warc-payload-digest").alias("digest"),
        "problem",
        F.col("block").alias("payload"),
    )
    return parsed.mapInArrow(
        _decode_payloads, parsed.drop("digest").schema.toNullable()
    )


def read_records(files: DataFrame) -> DataFrame:
    """Read all physical records as `headers, problem, block`.

    Each file is read up to its first corrupt record, which yields one row with the error and path.
    """

    def read_file(path: str) -> Iterator[tuple]:
        with open_file(path) as source:
            try:
                for headers, block in parse_records(source):
                    yield list(headers.items()), None, block
            except Malformed as error:
                yield [], f"{error}: {path}", None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return rows_to_batches(
            chain.from_iterable(map(read_file, paths)), _RECORD_ARROW_SCHEMA
        )

    return repartition_by_file(files.select("path").dropna(), "path").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble segmented records from `read_records`, keeping the first segment's headers.

    Duplicate segments count once. A record with a missing, conflicting or wrongly sized segment
    gets a `problem` and a null block, as does any segment without an origin id.
    One block per segment number is kept before the shuffle, so a group is never larger than the
    longest record, no matter how many records share the same id.
    """
    header = F.col("headers").getItem
    origin = F.coalesce(header("warc-segment-origin-id"), header("warc-record-id"))
    is_segment = header("warc-segment-number").isNotNull()
    has_origin = is_segment & origin.isNotNull()
    segments = records.filter(has_origin).select(
        origin.alias("origin"),
        header("warc-segment-number").try_cast("int").alias("number"),
        header("warc-segment-total-length").try_cast("long").alias("total"),
        "headers",
        "block",
    )
    content_hash = F.xxhash64("block", "total")
    reassembled = (
        segments.groupBy("origin", "number")
        .agg(
            (F.min(content_hash) != F.max(content_hash)).alias("conflicts"),
            *(F.first(name).alias(name) for name in ("total", "headers", "block")),
        )
        .groupBy("origin")
        .agg(
            F.bool_or("conflicts").alias("conflicts"),
            F.min_by("headers", "number").alias("headers"),
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
        )
        .withColumn("block", _concat_binary(F.col("parts.block")))
    )
    is_contiguous = F.col("parts.number").eqNullSafe(
        F.sequence(F.lit(1), F.size("parts"))
    )
    is_complete = is_contiguous & F.isnotnull("total") & ~F.col("conflicts")
    problem = (
        F.when(~is_complete, "missing or conflicting segment")
        .when(F.length("block") != F.col("total"), "wrong total length")
        .alias("problem")
    )
    standalone = records.filter(~has_origin).withColumn(
        "problem",
        F.when(is_segment, "segment without an origin").otherwise(F.col("problem")),
    )
    validated = standalone.unionByName(reassembled.select("headers", problem, "block"))
    return validated.withColumn("block", F.when(F.isnull("problem"), F.col("block")))


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Join each revisit to its response, copying `columns` and adding its page id as `refers_to`.

    These are null if the response is not in `captures`. The DataFrame is scanned three times, so
    stage it first with only the required columns.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = captures.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    originals = (
        captures.filter("record_type = 'response' AND record_id IS NOT NULL")
        .select("record_id", "page_id", *columns)
        .toDF("refers_to_id", "refers_to", *columns)
        .dropDuplicates(["refers_to_id"])
    )
    revisits = captures.filter(is_revisit).drop("refers_to", *columns)
    return non_revisits.unionByName(
        lookup_join(revisits, originals, ["refers_to_id"], "left")
    )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id, original` for duplicate payloads, shuffling digests instead of payloads."""
    digests = payloads.filter(F.length("payload") >= min_bytes).select(
        "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests = stage_as_parquet(digests, "digests")
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")
    )
    matched = lookup_join(digests, digest_groups.filter("n > 1"), ["digest"])
    return matched.filter("page_id != original").select("page_id", "original")


def _build_page_records(
    crawl_id: str,
    date: str,
    thresholds: SizeThresholds,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> Iterator[bytes]:
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(f"{crawl_id} {page_id}"),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, string.punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    head, body = build_http_response(payload, thresholds.chunk)
    if original is not None:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = record_id(f"{crawl_id} {original}")
        body = b""
    return segment_record(headers, head + body, thresholds.segment)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return record(headers, b"software: tillroll\r\nformat: WARC File Format 1.1\r\n")


def _decode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_cols = ["record_type", "digest", "problem", "payload"]
    for batch in slice_batches(batches, "payload"):
        problems, payloads = zip(
            *map(_decode_payload, *(batch[name].to_pylist() for name in input_cols))
        )
        yield (
            batch.drop_columns(input_cols[1:])
            .append_column("problem", pa.array(problems, pa.string()))
            .append_column("payload", pa.array(payloads, pa.binary()))
        )


def _decode_payload(
    record_type: str | None,
    digest: str | None,
    problem: str | None,
    block: bytes | None,
) -> tuple[str | None, bytes | None]:
    if problem or record_type != "response":
        return problem, None
    try:
        payload = extract_http_payload(block)
    except Malformed as error:
        return str(error), None
    actual = _digest(payload)
    is_comparable = (
        digest and len(digest) == len(actual) and digest.lower().startswith("sha256:")
    )
    if is_comparable and digest.lower() != actual:
        return "wrong payload digest", None
    return None, payload


def _digest(payload: bytes) -> str:
    return f"sha256:{hashlib.sha256(payload).hexdigest()}"


def _concat_binary(parts: Column) -> Column:
    """Concatenate binary values in linear time. Spark's casts to and from string preserve bytes."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
