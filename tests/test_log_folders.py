"""Compare per-config logs written directly by tasks with the output of Spark's writer."""

from clickloom.sources import click_logs
from tests.helpers import to_multiset

# Synthetic IDs covering every kind of character that must be escaped in a partition path.
EDGE_CASE_IDS = [
    "plain",
    "",
    "a/b=c",
    "50% {x}[y]^?*#'",
    'q"\\:\t\x7f',
    "a b+c",
    "..",
    "_x",
    "long" * 30,
]


def test_compacted_logs_use_one_file_per_part_in_spark_partition_layout(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(click_logs, "LINES_PER_FILE", 4)
    rows = [
        (config_id, file_name, "1\t2")
        for config_id in EDGE_CASE_IDS
        for file_name in ("train.tsv", "eval.tsv")
    ]
    rows += [
        ("plain", "train.tsv", line) for line in ["", '1\t"two\nlines"', *"abcdefghij"]
    ]
    lines_df = spark.createDataFrame(
        rows, "config_id STRING, file_name STRING, line STRING"
    )
    compacted_dir = tmp_path / "gathered"
    baseline_dir = tmp_path / "plain"
    click_logs.write_log_folders(lines_df, str(compacted_dir))
    click_logs.write_log_folders(lines_df, str(baseline_dir), gather=False)

    def list_partition_dirs(root):
        return {path.relative_to(root) for path in root.glob("logs/config_id=*/*")}

    assert list_partition_dirs(compacted_dir) == list_partition_dirs(baseline_dir)
    assert to_multiset(
        click_logs.read_log_folders(spark, str(compacted_dir))
    ) == to_multiset(rows)
    part_files = [
        path
        for path in compacted_dir.glob("logs/config_id=*/*/*")
        if ".gz" not in path.name
    ]
    assert all(path.name.startswith("part-") for path in part_files)
    assert max(path.read_bytes().count(b"\n") for path in part_files) == 4
