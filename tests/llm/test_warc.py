"""Test WARC round trips across split sizes, including corrupt records and nested archives."""

import gzip
import io
import random
from pathlib import Path

import pytest

from clickloom.llm import queries, warc
from clickloom.llm.warc_members import GZIP_MAGIC, MemberScanner, compress_record
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def record(block):
    return compress_record({"WARC-Type": "resource"}, block)


def scan(data, split_bytes):
    scanner = MemberScanner(io.BytesIO(data), len(data))
    ranges = (
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    return [[member.block for member in scanner.scan(*bounds)] for bounds in ranges]


def test_query_matches_sql_on_duplicate_and_edge_case_pages(spark, tmp_path, at_scale):
    htmls = [*EDGE_CASE_TEXTS, "é" * 50, "é" * 49 + "e"] * 3
    rows = [
        (len(htmls) - n, f"http://example.org/{n}", html)
        for n, html in enumerate(htmls)
    ]
    spark.createDataFrame(rows, PAGES_SCHEMA).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    result = queries.archive_pages(spark, str(tmp_path)).toArrow()
    assert_same_table(result, run_sql(str(tmp_path), queries.ARCHIVED_PAGES_SQL))
    assert result["record_type"].to_pylist().count("revisit") == 6


def test_round_trip_with_small_splits(spark, out):
    # The second URL simulates a WARC header injection.
    rows = [
        (None, None, "p" * 100),
        (-4, "a\r\nWARC-Type: x", "p" * 100),
        (2, "é", None),
    ]
    rows += [(3, "twice", "q" * 100)] * 2 + [(4, "copy", "q" * 100)]
    rows += [(10 + n, f"u{n}", f"WARC/1.1\r\n\r\n{n}") for n in range(20)]
    pages = add_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload"
    )
    assert sum(row.records for row in warc.write_warc(pages, out).collect()) == len(
        rows
    )

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out).glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)
    assert decompressed.count(b"\r\nWARC-Type: revisit") == 2

    records = warc.read_warc(spark, out, split_bytes=700).cache()
    actual = (
        warc.resolve_revisits(records, "payload")
        .select("page_id", "url", "payload")
        .collect()
    )
    expected = [
        (n, u and u.replace("\r\n", "%0D%0A"), (h or "").encode()) for n, u, h in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, out)


def test_empty_table(spark, out):
    assert warc.write_warc(spark.createDataFrame([], PAGES_SCHEMA), out).collect() == []
    assert warc.resolve_revisits(warc.read_warc(spark, out), "payload").collect() == []


@pytest.mark.parametrize("split", [1, 2, 3, 50, 1000])
def test_records_are_assigned_to_splits_by_start_offset(split):
    blocks = [b"x" * n for n in range(8)]
    members = list(map(record, blocks))
    blocks_by_split = scan(b"".join(members), split)
    assert sum(blocks_by_split, []) == blocks
    for index, block in enumerate(blocks):
        assert block in blocks_by_split[sum(map(len, members[:index])) // split]


@pytest.mark.parametrize("split", [997, 20_000, 1 << 20])
def test_magic_bytes_and_archives_in_payloads_are_not_parsed_as_records(split):
    random_bytes = random.Random(0).randbytes
    nested_records = [record(random_bytes(3000)) for _ in range(40)]
    blocks = [
        b"first",
        random_bytes(5000)
        + GZIP_MAGIC
        + gzip.compress(b"WARC/")
        + b"".join(nested_records),
        b"z",
    ]
    data = b"".join(
        gzip.compress(gzip.decompress(record(block)), 0) for block in blocks
    )
    assert sum(member in data for member in nested_records) > 20
    assert sum(scan(data, split), []) == blocks


@pytest.mark.parametrize("split", [499, 30_000, 1 << 20])
def test_reports_corruption_once_and_preserves_valid_records(split):
    blocks = [random.Random(n).randbytes(4000) for n in range(50)]
    members = list(map(record, blocks))
    # Simulate corruption: a flipped bit, two records in one gzip member, and a truncated file.
    members[3] = members[3][:900] + bytes([members[3][900] ^ 1]) + members[3][901:]
    members[25] = gzip.compress(gzip.decompress(members[25]) * 2)
    members[49] = members[49][:-5]
    expected = [None if n in (3, 25, 49) else block for n, block in enumerate(blocks)]
    assert sum(scan(b"".join(members), split), []) == expected
