"""Read and write headerless TSV click logs.

Each configuration has a directory containing ``train.tsv``, ``eval.tsv`` and the unlabeled
``test.tsv``. Two layouts are supported:

* ``<root>/<config>/train.tsv``: external input, where each log is a file or a directory of parts;
* ``<version>/logs/config_id=<config>/file_name=train.tsv/part-*``: output of this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.arrow import create_small_dataframe
from clickloom.functions.sql import (
    quote_identifier,
    string_literal,
    aliased_columns,
    with_expression_barrier,
    with_expressions,
)
from clickloom.functions.text import (
    TAB,
    closes_quote,
    join_line,
    opens_quote,
    is_multiline_record,
    split_line,
    split_records,
)
from clickloom.operators.lookup import broadcast_if_small
from clickloom.operators.parsing import parse_log_lines
from clickloom.sources import files
from clickloom.sources.folder_names import (
    has_long_name,
    restore_names,
    save_long_names,
    shorten_names,
)
from clickloom.sources.quarantine import require_accepted
from clickloom.sources.text_parts import write_text_parts
from clickloom.sources.versions import resolve
from clickloom.spec import DEFAULT_SPEC, FeatureSpec
from clickloom.workspace import checkpoint

# File names of the three logs in each configuration.
TRAIN_LOG = "train.tsv"
EVAL_LOG = "eval.tsv"
TEST_LOG = "test.tsv"

LOGS_FOLDER = "logs"
MULTI_LINE_MARKER = "_MULTI_LINE"
LINES_PER_FILE = 1_000_000
MULTI_LINE_RECORDS_PER_FILE = 10_000
_FILE_METADATA = "STRUCT<file_path: STRING, file_block_start: BIGINT>"

# SQL expressions that convert between a split name and its file name.
SPLIT_TO_FILE_EXPR = "concat(split, '.tsv')"
FILE_TO_SPLIT_EXPR = "left(file_name, length(file_name) - length('.tsv'))"


def write_lines(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    many_folders: bool = False,
) -> None:
    """Write the ``line`` column as text files with a bounded number of records.

    Valid records with a quoted line break go to separate small gzip files, flagged by a marker
    file. All other files stay splittable, and an unbalanced quote only affects its own line.
    ``many_folders`` selects a writer with less per-partition overhead on mounted file systems.
    """

    def write(df: DataFrame, **options: object) -> None:
        writer = shorten_names(df, partition_by).write.partitionBy(*partition_by)
        writer.save(path, "text", **options)

    observation = Observation()
    lines = lines.select(*partition_by, "line")
    is_multiline = F.expr(is_multiline_record("line"))
    is_long_name = F.expr(has_long_name(partition_by))
    observed_df = lines.observe(
        observation,
        F.count_if(is_multiline).alias("apart"),
        F.count_if(is_long_name).alias("long"),
    )
    if many_folders and partition_by and files.is_mounted(lines.sparkSession, path):
        single_line_df = shorten_names(observed_df.where(~is_multiline), partition_by)
        write_text_parts(single_line_df, path, partition_by, LINES_PER_FILE)
    else:
        write(
            observed_df.where(~is_multiline),
            maxRecordsPerFile=LINES_PER_FILE,
            compression="none",
        )
    if observation.get.get("long"):
        save_long_names(lines, partition_by, path)
    if observation.get.get("apart"):
        options = {
            "maxRecordsPerFile": MULTI_LINE_RECORDS_PER_FILE,
            "compression": "gzip",
        }
        write(lines.where(is_multiline), mode="append", **options)
        files.write_bytes(lines.sparkSession, f"{path}/{MULTI_LINE_MARKER}")


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    partition_by: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read each ``line``, without its line ending, along with its file's URL-encoded ``path``.

    Multiline records written by :func:`write_lines` are read back intact. For other files,
    ``multi_line`` merges the lines from an opening quote through the line that closes it.
    """
    schema = ", ".join(
        f"{quote_identifier(name)} STRING" for name in ("value", *partition_by)
    )
    # An empty partition value is read back as null.
    partition_exprs = [
        f"coalesce({quote_identifier(name)}, '') AS {quote_identifier(name)}"
        for name in partition_by
    ]

    def scan(
        source_paths: list[str], line_expr: str = "value", **options: object
    ) -> DataFrame:
        text_df = spark.read.schema(schema).text(source_paths, lineSep="\n", **options)
        if partition_by and not files.has_glob_match(
            spark, f"{source_paths[0]}/{partition_by[0]}=*"
        ):
            # Spark cannot discover partition columns when there are no partition directories.
            text_df = create_small_dataframe(
                spark, [], f"{schema}, _metadata {_FILE_METADATA}"
            )
        position_expr = (
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
        )
        return text_df.selectExpr(
            *partition_exprs,
            "_metadata.file_path AS path",
            position_expr,
            f"{line_expr} AS line",
        )

    paths = [paths] if isinstance(paths, str) else list(paths)
    marked_paths = [
        path for path in paths if files.exists(spark, f"{path}/{MULTI_LINE_MARKER}")
    ]
    dfs = []
    if unmarked_paths := [path for path in paths if path not in marked_paths]:
        dfs.append(
            _join_quoted_lines(scan(unmarked_paths))
            if multi_line
            else scan(unmarked_paths)
        )
    for path in marked_paths:
        records_expr = f"explode({split_records('value')})"
        dfs.append(scan([path], records_expr, wholetext=True, pathGlobFilter="*.gz"))
        if files.has_glob_match(spark, path + "/*" * len(partition_by) + "/*.txt"):
            dfs.append(scan([path], pathGlobFilter="*.txt"))
    lines = reduce(lambda a, b: a.unionByName(b), (df.drop("place") for df in dfs))
    for path in paths:
        lines = restore_names(lines, partition_by, path)
    return with_expressions(
        lines, {"line": r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"}
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Reassemble records with quoted line breaks, sorting only files that have an open quote.

    Whether a line ends inside a quote depends on whether it started inside one. Each line sets,
    preserves or toggles that state, so running window aggregates give the state after every line.
    """
    affected_paths_df = checkpoint(
        lines.where(opens_quote("line")).select("path").distinct()
    )
    if affected_paths_df.isEmpty():
        return lines
    affected_paths_df = broadcast_if_small(affected_paths_df)
    asc_window, desc_window = (
        f"OVER (PARTITION BY path ORDER BY place {direction})"
        for direction in ("", "DESC")
    )
    continuation_expr = """concat('"', line)"""
    toggle_parity_expr = f"count_if(opens AND NOT stays) {asc_window} % 2 = 1"
    steps = [
        {"opens": opens_quote("line"), "closes": closes_quote("line")},
        {"stays": f"IF(NOT closes, opens, {opens_quote(continuation_expr)})"},
        {
            "flipped": toggle_parity_expr,
            "will_close": f"last(closes, true) {desc_window}",
        },
        {"base": "IF(opens = stays, opens <> flipped, NULL)"},
        {"base": f"coalesce(last(base, true) {asc_window}, false)"},
        {
            "continues": f"coalesce(will_close AND lag(base <> flipped) {asc_window}, false)"
        },
        {"record": f"count_if(NOT continues) {asc_window}"},
    ]
    numbered_df = reduce(
        with_expressions, steps, lines.join(affected_paths_df, "path", "semi")
    )
    merged_df = numbered_df.groupBy(*lines.drop("place", "line").columns, "record").agg(
        F.expr(
            r"array_join(sort_array(collect_list(struct(place, line))).line, '\n') AS line"
        )
    )
    return (
        lines.join(affected_paths_df, "path", "anti")
        .drop("place")
        .unionByName(merged_df.drop("record"))
    )


def read_click_log(
    spark: SparkSession,
    paths: str | Sequence[str],
    spec: FeatureSpec = DEFAULT_SPEC,
    labeled: bool = True,
) -> DataFrame:
    """Parse log files into typed rows, failing the job on any malformed line.

    To quarantine malformed lines instead, use :func:`read_lines` and ``parse_log_lines``.
    """
    return require_accepted(
        parse_log_lines(read_lines(spark, paths).drop("path"), spec, labeled)
    )


def read_unlabeled_log(
    spark: SparkSession, paths: str | Sequence[str], spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Read logs that have no label field. See :func:`read_click_log`."""
    return read_click_log(spark, paths, spec, labeled=False)


def write_click_log(df: DataFrame, path: str) -> None:
    """Write all columns, in order, as a log with no header or index column."""
    write_lines(
        df.selectExpr(f"{join_line(map(quote_identifier, df.columns))} AS line"), path
    )


def format_log_lines(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Format rows with a ``config_id`` and ``split`` as input for :func:`write_log_folders`."""
    line_expr = join_line(map(quote_identifier, fields))
    return df.selectExpr(
        "config_id", f"{SPLIT_TO_FILE_EXPR} AS file_name", f"{line_expr} AS line"
    )


def write_log_folders(lines: DataFrame, output_dir: str, gather: bool = True) -> None:
    """Write ``(config_id, file_name, line)`` rows, partitioned by configuration and file name.

    ``gather`` first rebalances by the partition columns, so small logs do not get a part file from
    every task; Spark still splits the large ones. Disable it when there are only a few logs.
    """
    partition_cols = ("config_id", "file_name")
    if gather:
        lines = lines.hint("rebalance", *partition_cols)
    write_lines(
        lines, f"{output_dir}/{LOGS_FOLDER}", partition_cols, many_folders=gather
    )


def read_log_folders(
    spark: SparkSession,
    root: str,
    file_names: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read all logs, or only ``file_names``, as ``(config_id, file_name, line)`` rows."""
    input_dir = resolve(spark, root)
    partition_cols = ["config_id", "file_name"]
    if files.exists(spark, f"{input_dir}/{LOGS_FOLDER}/_SUCCESS") or input_dir != root:
        lines = read_lines(spark, f"{input_dir}/{LOGS_FOLDER}", partition_cols).drop(
            "path"
        )
        return (
            lines
            if file_names is None
            else lines.where(F.col("file_name").isin(*file_names))
        )
    file_glob = "*.tsv" if file_names is None else "{" + ",".join(file_names) + "}"
    pattern = string_literal(r".*/([^/]+)/([^/]+\.tsv)(?:/[^/]+)?$")
    partition_exprs = {
        name: files.decoded_path(f"regexp_extract(path, {pattern}, {group})")
        for group, name in enumerate(partition_cols, start=1)
    }
    return read_lines(
        spark, f"{input_dir}/*/{file_glob}", multi_line=multi_line
    ).select(*aliased_columns(partition_exprs), "line")


def read_log_files(
    spark: SparkSession,
    config_id: str,
    train: str,
    held_out: str,
    test: str | None = None,
) -> DataFrame:
    """Read one configuration's logs from explicit paths, like :func:`read_log_folders`."""
    log_dfs = (
        read_lines(spark, path).select(F.lit(config_id), F.lit(name), "line")
        for name, path in ((TRAIN_LOG, train), (EVAL_LOG, held_out), (TEST_LOG, test))
        if path
    )
    return reduce(lambda a, b: a.union(b), log_dfs).toDF(
        "config_id", "file_name", "line"
    )


def split_text_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``line`` with one raw string column per field, converting empty fields to null."""
    split_expr = (
        f"transform({split_line('line', TAB)}, text -> IF(text = '', NULL, text))"
    )
    field_exprs = {
        name: f"get(_fields, {position})" for position, name in enumerate(names)
    }
    split_df = with_expression_barrier(lines, "_fields", split_expr)
    return with_expressions(split_df, field_exprs).drop("_fields", "line")
