"""Queries for stored model configurations and the logs and vocabularies they define."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import factors
from clickloom.plans import configurations
from clickloom.plans.prepare import write_configured_logs
from clickloom.queries import sql_fragments as sql
from clickloom.sources.click_logs import FILE_TO_SPLIT_EXPR, read_log_folders
from clickloom.sources.quarantine import select_valid_rows
from clickloom.sources.tables import REPORT_FIELDS, read_table
from clickloom.workspace import scratch_folder


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


# `listed` has one row per entry of a valid configuration; `factor` is null for non-string entries.
_WITH_FACTORS = f"""
WITH stored AS (
    SELECT config_id, count(*) AS stored_rows,
        max(CASE WHEN json_valid(config_json) THEN config_json END) AS document
    FROM feature_configs GROUP BY config_id
), checked AS (
    SELECT *, CASE WHEN stored_rows > 1 THEN 'duplicate'
        WHEN json_type(document, '$.factors') = 'ARRAY' THEN 'ok' ELSE 'invalid' END AS status
    FROM stored
), entries AS (
    SELECT config_id, unnest(range(len(list)))::INT AS factor_position, unnest(list) AS entry
    FROM (
        SELECT config_id, list_transform({list(factors.DEFAULT_FACTORS)}, lambda x: to_json(x))
            || json_extract(document, '$.factors[*]') AS list
        FROM checked WHERE status = 'ok')
), listed AS (
    SELECT *, CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$' END AS factor FROM entries
)"""


def select_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the configuration for each ID in the report, flagging missing and duplicate IDs."""
    report_df, configs_df = _read_tables(
        spark, data_dir, "ad_report", "feature_configs"
    )
    report_counts_df = report_df.groupBy("config_id").agg(
        F.count("*").alias("report_rows")
    )
    return factors.fetch_configs(report_counts_df, configs_df)


REQUESTED_CONFIGS_SQL = """
SELECT r.config_id, report_rows, count(c.config_id) AS stored_rows,
    CASE stored_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'duplicate' END AS status,
    CASE WHEN stored_rows = 1 THEN max(c.config_json) END AS config_json
FROM (SELECT config_id, count(*) AS report_rows FROM ad_report GROUP BY config_id) r
LEFT JOIN feature_configs c ON c.config_id = r.config_id GROUP BY r.config_id, report_rows"""


def extract_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid configuration's ordered factors and record why the rest were rejected."""
    configs_df = read_table(spark, data_dir, "feature_configs")
    return factors.extract_factors(
        configurations.validate_configs(configs_df, scratch_folder(spark, "factors"))
    )


FACTOR_LIST_SQL = f"""{_WITH_FACTORS}
SELECT config_id, factor_position, entry ->> '$' AS factor, factor_position < 4 AS is_default
FROM listed"""


def classify_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid configuration, factor position and factor kind from the catalog."""
    configs_df, catalog_df = _read_tables(
        spark, data_dir, "feature_configs", "factor_catalog"
    )
    positions_df = select_valid_rows(
        factors.classify_factors(factors.parse_configs(configs_df), catalog_df)
    )
    map_entries = ", ".join(
        f"'{kind}', {kind}_positions" for kind in factors.FACTOR_KINDS
    )
    return positions_df.selectExpr(
        "config_id", f"explode(map({map_entries})) AS (kind, listed)"
    ).selectExpr("config_id", "kind", "explode(listed) AS factor_position")


FACTOR_KINDS_SQL = f"""{_WITH_FACTORS}
SELECT DISTINCT config_id, kind, factor_position FROM listed JOIN factor_catalog USING (factor)
WHERE kind IN {factors.FACTOR_KINDS}"""


def resolve_feature_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list positions of each configuration's integer, float and categorical factors."""
    return configurations.resolve_feature_positions(
        *_read_tables(spark, data_dir, "feature_configs", "factor_catalog")
    )


_POSITION_LISTS = ", ".join(f"""CASE WHEN status = 'ok' THEN coalesce(
        string_agg(factor_position, ',' ORDER BY factor_position) FILTER (kind = '{kind}'), '')
    END AS {kind}_positions""" for kind in factors.FACTOR_KINDS)

FEATURE_POSITIONS_SQL = f"""{_WITH_FACTORS}
SELECT config_id, status, {_POSITION_LISTS}
FROM checked LEFT JOIN listed USING (config_id)
LEFT JOIN (SELECT DISTINCT * FROM factor_catalog) USING (factor) GROUP BY config_id, status"""


def check_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report file's header against its configuration's factor list."""
    lines_df, configs_df = _read_tables(
        spark, data_dir, "report_lines", "feature_configs"
    )
    return factors.check_headers(lines_df, factors.parse_configs(configs_df))


HEADER_VERDICTS_SQL = f"""{_WITH_FACTORS}, compared AS (
    SELECT file_id, config_id, expected, coalesce({sql.fields("line", " ")}, []) AS names
    FROM report_lines LEFT JOIN (
        SELECT config_id, list(factor ORDER BY factor_position) AS expected
        FROM listed WHERE factor IS NOT NULL GROUP BY config_id) USING (config_id)
    WHERE line_no = 0
), counted AS (
    SELECT *,
        len(list_filter(list_distinct(expected), lambda x: x NOT IN names))::INT AS missing_columns,
        CASE WHEN expected IS NOT NULL THEN
            len(list_filter(list_distinct(names), lambda x: x NOT IN expected))::INT
        END AS extra_columns
    FROM compared
)
SELECT file_id, config_id,
    CASE WHEN expected IS NULL THEN 'no_config' WHEN names = expected THEN 'match'
        WHEN missing_columns = 0 AND extra_columns = 0 THEN 'reordered' ELSE 'mismatch'
    END AS verdict, missing_columns, extra_columns
FROM counted"""


def configured_click_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each configuration's logs with the columns it specifies and return the lines."""
    logs_dir = write_configured_logs(
        *_read_tables(
            spark, data_dir, "ad_report", "feature_configs", "factor_catalog"
        ),
        scratch_folder(spark, "configured-logs"),
    )
    lines_df = read_log_folders(spark, logs_dir)
    return lines_df.selectExpr("config_id", f"{FILE_TO_SPLIT_EXPR} AS split", "line")


_FORMATTED_FIELD = " ".join(
    f"WHEN '{name}' THEN {sql.tsv_field(name)}" for name in REPORT_FIELDS
)

CONFIGURED_LINES_SQL = f"""{_WITH_FACTORS}, layouts AS (
    SELECT config_id, list(factor ORDER BY section, first_position) AS columns
    FROM (
        SELECT config_id, factor, min(factor_position) AS first_position,
            min(CASE WHEN factor = 'conversions' THEN 0 WHEN kind = 'integer' THEN 1
                WHEN kind = 'categorical' THEN 2 END) AS section
        FROM listed LEFT JOIN factor_catalog USING (factor)
        WHERE factor IN {REPORT_FIELDS} GROUP BY config_id, factor)
    WHERE section IS NOT NULL GROUP BY config_id
)
SELECT config_id, split,
    array_to_string(list_transform(columns, lambda x: CASE x {_FORMATTED_FIELD} END), '\t') AS line
FROM {sql.expanded("ad_report")} JOIN layouts USING (config_id)"""


def configured_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vocabularies for each configuration's categorical factors using only its own rows."""
    vocabularies_df = configurations.fit_configured_vocabularies(
        *_read_tables(
            spark, data_dir, "ad_report", "feature_configs", "factor_catalog"
        ),
        scratch_folder(spark, "configured-vocabularies"),
    )
    return vocabularies_df.withColumnRenamed("feature", "factor")


CONFIGURED_VOCABULARIES_SQL = f"""{_WITH_FACTORS}, used AS (
    FROM (SELECT *, feature AS factor FROM {sql.tokens("ad_report", REPORT_FIELDS)})
    SEMI JOIN (FROM listed JOIN factor_catalog USING (factor) WHERE kind = 'categorical')
        USING (config_id, factor)
    WHERE split = 'train' AND conversions IS NOT NULL
)
FROM {sql.vocabulary("used", "config_id, factor", "if(conversions > 1, conversions + 1, 1)")}"""
