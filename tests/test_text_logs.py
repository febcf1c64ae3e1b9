"""Tests for delimited text parsing and formatting, and jobs that read and write logs and reports."""

import itertools
from pathlib import Path

import pytest

from clickloom import DEFAULT_SPEC, FeatureSpec
from clickloom.functions.sql import string_literal
from clickloom.functions.text import TAB, parse_integer, split_line
from clickloom.operators.parsing import conform_schema, parse_log_lines
from clickloom.plans import prepare
from clickloom.sources import click_logs
from clickloom.sources.ad_reports import read_report_lines
from clickloom.sources.quarantine import select_valid_rows, read_quarantine
from clickloom.sources.tables import read_table
from tests.helpers import to_multiset, write_file


def reference_split_line(line):
    fields, rest = [], line + "\t"
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition("\t")
        else:
            field, rest = "", rest[1:]
            while not rest.startswith('"\t'):
                if not rest or (rest[0] == '"' and not rest.startswith('""')):
                    return None
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            rest = rest[2:]
        fields.append(field)
    return fields


def enumerate_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_split_line_matches_reference_implementation(spark):
    lines = [*enumerate_strings('a"\t\\', 6), '"' + '""x' * 50_000 + '"\tend']
    split_df = spark.createDataFrame(lines, "string").selectExpr(
        "value", split_line("value", TAB)
    )
    assert dict(split_df.collect()) == {
        line: reference_split_line(line) for line in lines
    }


def test_parse_integer_accepts_only_ascii_integers_in_int64_range(spark):
    expected = {"007": 7, "+4": 4, "-0": 0, "0" * 30 + "5": 5, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        ["", "+", "2.0", "1e3", " 1", "1\n", "٣", "1,204", str(2**63)]
    )
    df = spark.createDataFrame(list(expected), "string")
    assert dict(df.selectExpr("value", parse_integer("value")).collect()) == expected


def test_string_literal_round_trips_special_characters(spark):
    values = ["it's", "\\", "\\'", '"', "\t\n", "\\u0041", "%_", "${spark.master}", "é"]
    assert (
        list(spark.range(1).selectExpr(*map(string_literal, values)).first()) == values
    )


@pytest.mark.parametrize("alphabet", ['a"\t\\ \r', 'a"\t\n\r'])
def test_click_log_round_trip_preserves_tokens(spark, out, alphabet):
    rows = [
        (1, i, token, token[::-1])
        for i, token in enumerate(enumerate_strings(alphabet, 4))
    ]
    click_logs.write_click_log(
        spark.createDataFrame(rows, DEFAULT_SPEC.raw_schema()), out
    )
    assert to_multiset(click_logs.read_click_log(spark, out)) == to_multiset(rows)


def test_read_click_log_fills_defaults_and_accepts_lf_and_crlf(spark, tmp_path):
    path = write_file(tmp_path / "train.tsv", "1\t\t\tUS\r\n0\t3\tz\t\n")
    assert to_multiset(click_logs.read_click_log(spark, path)) == to_multiset(
        [(1, -1, "", "US"), (0, 3, "z", "")]
    )


@pytest.mark.parametrize(
    ("line", "reason"),
    [("\t1\ta\tb", "missing_label"), ("1\tabc\ta\tb", "bad_integer")],
)
def test_read_click_log_fails_on_malformed_line(spark, tmp_path, line, reason):
    with pytest.raises(Exception, match=reason):
        click_logs.read_click_log(
            spark, write_file(tmp_path / "train.tsv", line)
        ).count()


def test_parse_log_lines_supports_custom_feature_spec(spark):
    spec = FeatureSpec(
        integers=(), floats=("bid-floor",), categoricals=("select",), label="y"
    )
    lines_df = spark.createDataFrame(
        ["1\t0.5\ta", "0\t\tb", "1\t.5\tc"], "string"
    ).toDF("line")
    parsed_df = parse_log_lines(lines_df, spec)
    assert to_multiset(select_valid_rows(parsed_df)) == to_multiset(
        [(1, 0.5, "a"), (0, -1.0, "b")]
    )
    assert ("bad_float", "1\t.5\tc") in to_multiset(
        parsed_df.select("status", "rejected_text")
    )


def test_conform_schema_is_idempotent(spark, awkward_dir):
    conformed_df = select_valid_rows(
        conform_schema(read_table(spark, awkward_dir, "click_log"), DEFAULT_SPEC)
    )
    assert to_multiset(
        select_valid_rows(conform_schema(conformed_df, DEFAULT_SPEC))
    ) == to_multiset(conformed_df)


def test_report_line_numbers_are_continuous_across_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    write_file(
        tmp_path / "a b+c" / "week_test.tsv", "".join(f"{n}\n" for n in range(5000))
    )
    write_file(tmp_path / "d" / "latest.tsv", "0\n1\n")
    lines_df = read_report_lines(spark, str(tmp_path))
    assert to_multiset(
        lines_df.select("config_id", "split", "line_no", "line")
    ) == to_multiset(
        [("a b+c", "eval", n, str(n)) for n in range(5000)]
        + [("d", "train", n, str(n)) for n in range(2)]
    )


def test_prepare_click_logs_expands_and_quarantines_rows_idempotently(
    spark, tmp_path, out
):
    reports_dir = tmp_path / "reports"
    train_text = (
        'geo conversions zone_id impressions\nNA 2 007 5\n"x y" 0  \nNA 2.0 1 1\nNA\n'
    )
    write_file(reports_dir / "a" / "a_train.tsv", train_text)
    write_file(
        reports_dir / "a" / "a_test.tsv",
        "conversions impressions zone_id geo\n1 1 z DE\n",
    )
    write_file(reports_dir / "b" / "b_train.tsv", "conversions impressions\n")
    for _ in range(2):
        prepare.prepare_click_logs(spark, str(reports_dir), out)
    assert to_multiset(click_logs.read_log_folders(spark, out)) == {
        ("a", "train.tsv", "1\t5\t007\tNA"): 3,
        ("a", "train.tsv", "0\t\t\tx y"): 1,
        ("a", "eval.tsv", "1\t1\tz\tDE"): 1,
    }
    assert to_multiset(
        read_quarantine(spark, out).select("config_id", "line_no", "reason")
    ) == to_multiset(
        [("a", 3, "bad_integer"), ("a", 4, "bad_field_count"), ("b", 0, "bad_header")]
    )


def test_rewrite_logs_preserves_field_values(spark, tmp_path, out):
    content = '007\t"a"\t"b\tc"\n\n"cut\tx\n1\t"p\nq"\t2\n'
    write_file(tmp_path / "in" / "wide" / "train.tsv", content)
    input_dir = str(tmp_path / "in")
    prepare.rewrite_logs(spark, input_dir, out)
    assert to_multiset(
        click_logs.read_log_folders(spark, out).select("line")
    ) == to_multiset([('007\ta\t"b\tc"',), ("",), ('"""cut"\tx',), ('1\t"p\nq"\t2',)])
    prepare.rewrite_logs(spark, input_dir, out, positions=[2, 0])
    assert to_multiset(
        click_logs.read_log_folders(spark, out).select("line")
    ) == to_multiset([('"b\tc"\t007',), ("\t",), ('\t"""cut"',), ("2\t1",)])


def test_configured_logs_include_column_metadata_and_quarantined_rows(
    spark, awkward_dir, out
):
    table_names = ("ad_report", "feature_configs", "factor_catalog")
    output_dir = prepare.write_configured_logs(
        *(read_table(spark, awkward_dir, n) for n in table_names), out
    )
    columns_df = (
        spark.read.parquet(f"{output_dir}/columns")
        .where("config_id = '007'")
        .orderBy("position")
    )
    assert [(row.name, row.kind) for row in columns_df.collect()] == [
        ("conversions", "label"),
        *((name, "integer") for name in ("impressions", "clicks", "revenue")),
        *((name, "categorical") for name in ("zone_id", "geo")),
    ]
    assert set(
        to_multiset(read_quarantine(spark, out).select("config_id", "reason"))
    ) == {
        ("twice", "duplicate"),
        ("broken", "invalid"),
        ("absent", "missing"),
        ("only positives", "missing"),
        ("only refunds", "missing"),
    }
    assert Path(output_dir, "logs", "config_id=007", "file_name=train.tsv").is_dir()
