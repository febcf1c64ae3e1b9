"""Write web pages as gzip WARC archives, and read archives of any size in parallel splits."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.expressions import pack_rows, text_or_empty, unpack_rows
from clickloom.llm.tasks import map_rows
from clickloom.llm.warc_members import (
    BLANK_LINE,
    Member,
    MemberScanner,
    compress_record,
)
from clickloom.operators.lookup import broadcast_if_small
from clickloom.sources import files
from clickloom.workspace import checkpoint

SUFFIX = ".warc.gz"
SPLIT_BYTES = 32 << 20
BUFFER_BYTES = 1 << 20

# The standard WARC profile for a revisit whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

RECORD_SCHEMA = """file STRING, offset BIGINT, length BIGINT, record_type STRING, record_id STRING,
    refers_to_record STRING, page_id BIGINT, url STRING, date STRING, payload BINARY"""


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits that refer to it. Null HTML becomes an empty
    payload, a null id or URL is omitted from the header, and control characters in a URL are
    percent-encoded. Duplicate rows produce duplicate records, so rows that tie for the smallest id
    are all responses.

    Returns:
        The ``file`` name and number of ``records`` for each archive.

    Tasks write to hidden temporary files, and only the files of successful tasks are renamed.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    files.make_folder(spark, output_dir)
    location = files.qualify_path(spark, output_dir)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("visits"))
        .where("visits > 1 AND original_id IS NOT NULL")
        .drop("visits")
    )
    is_revisit = F.expr("original_id IS NOT NULL AND NOT page_id <=> original_id")
    records_df = payloads_df.join(
        broadcast_if_small(checkpoint(originals_df)), "digest", "left"
    ).select(
        *payloads_df.columns,
        _record_id("page_id"),
        F.when(is_revisit, _record_id("original_id")),
    )
    write_partition = partial(_write_temp_archive, location, timestamp)
    temp_files_df = checkpoint(
        map_rows(
            records_df, write_partition, "draft STRING, file STRING, records BIGINT"
        )
    )
    return checkpoint(
        map_rows(
            temp_files_df,
            partial(_commit_archives, location),
            "file STRING, records BIGINT",
        )
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at a path, with one task per ``split_bytes``.

    ``payload`` is the raw body for an HTTP message, and the entire content block otherwise.
    A byte range that is not a gzip member containing exactly one record produces a row with
    ``record_type`` set to ``damaged``. The result does not depend on the split size.
    """
    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    splits_df = archives_df.where("length > 0").selectExpr(
        "path",
        "length",
        f"explode(sequence(0L, length - 1, {split_bytes:d}L)) AS start",
    )
    repartitioned_df = splits_df.repartition(max(splits_df.count(), 1))
    return map_rows(repartitioned_df, partial(_read_splits, split_bytes), RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page id as ``refers_to``.

    These values are null if the response is missing from the input. The input is scanned several
    times, so materialize it first, keeping only as much of the payload as needed.
    """
    packed_df = pack_rows(records_df, "record_type", "refers_to_record", *columns)
    referenced_ids_df = records_df.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    responses_df = (
        records_df.where("record_type = 'response'")
        .join(referenced_ids_df, "record_id", "semi")
        .dropDuplicates(["record_id"])
        .select(
            F.col("record_id").alias("refers_to_record"),
            F.expr("page_id refers_to"),
            *columns,
        )
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    revisits_df = packed_df.where(is_revisit).drop(*columns)
    resolved_df = revisits_df.join(
        broadcast_if_small(checkpoint(responses_df)), "refers_to_record", "left"
    )
    combined_df = resolved_df.unionByName(
        packed_df.where(~is_revisit), allowMissingColumns=True
    )
    return unpack_rows(combined_df, *columns, "refers_to")


def _record_id(page_id_column: str) -> Column:
    """Derive a record id from the page id and digest, so a revisit can reference its response."""
    record_hash = F.sha2(
        F.concat_ws(":", F.col(page_id_column).cast("string"), "digest"), 256
    )
    return F.concat(F.lit("<urn:sha256:"), record_hash, F.lit(">"))


def _write_temp_archive(
    location: str, date: str, rows: Iterator[tuple]
) -> Iterator[tuple]:
    first_row = next(rows, None)
    if first_row is None:
        return
    fs, root = files.get_arrow_fs_and_path(location)
    temp_name = f"_draft-{uuid.uuid4().hex}"
    num_records = 0
    with fs.open_output_stream(f"{root}/{temp_name}", None, BUFFER_BYTES) as stream:
        for page_id, url, payload, digest, record_id, refers_to in chain(
            [first_row], rows
        ):
            fields = {
                "WARC-Type": "revisit" if refers_to else "response",
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": f"sha256:{digest}",
                "WARC-Refers-To": refers_to,
                "WARC-Profile": refers_to and REVISIT_PROFILE,
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            block = (
                HTTP_HEADER % len(payload)
                + BLANK_LINE
                + (b"" if refers_to else payload)
            )
            stream.write(compress_record(fields, block))
            num_records += 1
    yield temp_name, f"part-{TaskContext.get().partitionId():06d}{SUFFIX}", num_records


def _commit_archives(location: str, drafts: Iterator[tuple]) -> Iterator[tuple]:
    fs, root = files.get_arrow_fs_and_path(location)
    for temp_name, final_name, num_records in drafts:
        # An earlier attempt of this task may have already renamed the file.
        if not fs.get_file_info(f"{root}/{final_name}").is_file:
            fs.move(f"{root}/{temp_name}", f"{root}/{final_name}")
        yield final_name, num_records


def _read_splits(split_bytes: int, splits: Iterator[tuple]) -> Iterator[tuple]:
    for path, size, start in splits:
        fs, fs_path = files.get_arrow_fs_and_path(path)
        with io.BufferedReader(fs.open_input_file(fs_path), BUFFER_BYTES) as file:
            for member in MemberScanner(file, size).scan(
                start, min(start + split_bytes, size)
            ):
                yield path, member.start, member.end - member.start, *_parse_record(
                    member
                )


def _parse_record(member: Member) -> tuple:
    get_field = member.fields.get
    payload = member.block
    if get_field("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    id_match = re.fullmatch(r"-?[0-9]{1,19}", get_field("page-id", ""))
    page_id = (
        int(id_match[0]) if id_match and -(2**63) <= int(id_match[0]) < 2**63 else None
    )
    return (
        get_field("warc-type", "damaged"),
        get_field("warc-record-id"),
        get_field("warc-refers-to"),
        page_id,
        get_field("warc-target-uri"),
        get_field("warc-date"),
        payload,
    )
