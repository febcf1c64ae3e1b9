"""Jobs that process all stored configurations in a single run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from clickloom.functions.sql import (
    string_literal,
    aliased_columns,
    string_array,
    with_expressions,
)
from clickloom.operators.conversions import report_to_click_log, weight_conversions
from clickloom.operators.factors import (
    FACTOR_KINDS,
    LABEL_FACTOR,
    classify_factors,
    group_factors_by_kind,
    parse_configs,
    select_configs,
)
from clickloom.operators.features import with_slots
from clickloom.operators.group_training import GroupFitResult, train_per_group
from clickloom.operators.lookup import join_lookup
from clickloom.operators.parsing import parse_text_fields
from clickloom.operators.patterns import count_patterns, count_slot_patterns
from clickloom.operators.reports import (
    header_position,
    parse_report_headers,
    split_data_lines,
)
from clickloom.operators.scoring import Model
from clickloom.operators.training import DEFAULT_L2
from clickloom.operators.vocabulary import Transform, rank_tokens, token_counts
from clickloom.plans.prepare import report_field_catalog
from clickloom.sources.exports import export_model, load_model, load_report
from clickloom.sources.quarantine import (
    QUARANTINE_FOLDER,
    select_valid_rows,
    rejected,
    write_quarantine,
)
from clickloom.sources.tables import REPORT_FIELDS
from clickloom.sources.versions import publish_version
from clickloom.spec import DEFAULT_SPEC, FeatureSpec, slot_column
from clickloom.workspace import checkpoint, materialize

BY_CONFIG = ("config_id",)


def validate_configs(configs: DataFrame, folder: str) -> DataFrame:
    """Return valid parsed configurations; quarantine duplicate and invalid ones in ``folder``."""
    parsed = checkpoint(parse_configs(configs))
    write_quarantine(rejected(parsed, "config_id"), folder)
    return select_valid_rows(parsed)


def resolve_feature_positions(
    configs: DataFrame, catalog: DataFrame, config_ids: Iterable[str] | None = None
) -> DataFrame:
    """Return comma-separated factor positions by kind, for all configurations or the given ids.

    A duplicate or invalid configuration is flagged in ``status`` and does not affect the others.
    """
    positions = classify_factors(
        parse_configs(select_configs(configs, config_ids)), catalog
    )
    return with_expressions(
        positions,
        {
            f"{kind}_positions": f"array_join({kind}_positions, ',')"
            for kind in FACTOR_KINDS
        },
    )


def fit_configured_vocabularies(
    report: DataFrame,
    configs: DataFrame,
    catalog: DataFrame,
    output_root: str,
    frequency_threshold: int = DEFAULT_SPEC.frequency_threshold,
) -> DataFrame:
    """Fit and publish vocabularies for each configuration's categorical factors.

    Each training row is weighted by the number of rows that conversion expansion would produce.
    """
    config_factors = group_factors_by_kind(
        parse_configs(configs), report_field_catalog(catalog)
    )
    flag_exprs = {
        f"lists_{field}": f"array_contains(categorical_factors, {string_literal(field)})"
        for field in REPORT_FIELDS
    }
    config_flags = checkpoint(
        select_valid_rows(config_factors).select(
            "config_id", *aliased_columns(flag_exprs)
        )
    )
    # Prune columns that no configuration uses so they are never read.
    usage_flags = config_flags.selectExpr(
        *(f"bool_or({flag})" for flag in flag_exprs)
    ).first()
    fields = [field for field, is_used in zip(REPORT_FIELDS, usage_flags) if is_used]

    train_rows = report.where(f"split = 'train' AND {LABEL_FACTOR} IS NOT NULL")
    weighted = weight_conversions(
        train_rows.selectExpr("*", f"{LABEL_FACTOR} AS label"), "label"
    )
    tokens = join_lookup(weighted, config_flags, BY_CONFIG).select(
        "config_id",
        "copies",
        *aliased_columns({name: f"IF(lists_{name}, {name}, NULL)" for name in fields}),
    )
    counts = token_counts(tokens, fields, BY_CONFIG, "copies")
    vocabulary = rank_tokens(counts, frequency_threshold, BY_CONFIG)
    with publish_version(report.sparkSession, output_root) as folder:
        vocabulary.write.partitionBy(*BY_CONFIG).parquet(f"{folder}/vocabularies")
    return vocabulary


def train_per_configuration(
    report: DataFrame,
    model_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    l2: float = DEFAULT_L2,
) -> DataFrame:
    """Train and export one default model per ``config_id`` in the report.

    The bundle contains each configuration's weights and vocabularies, the returned ``summary``, and
    the configurations that were ``skipped`` because of a missing label class.
    """
    click_log = report_to_click_log(
        report.where(f"{LABEL_FACTOR} >= 0"), [*BY_CONFIG, "split"]
    )
    rows = weight_conversions(click_log, spec.label)
    transform = Transform.fit(rows.where("split = 'train'"), spec, BY_CONFIG, "copies")
    patterns = count_patterns(
        transform.encode(rows), spec, [*BY_CONFIG, "split"], "copies"
    )
    fit_result = train_per_group(patterns, spec, BY_CONFIG, l2)
    return export_models_with_summary(fit_result, transform, model_dir, wanted=report)


def train_configured_models(
    report_lines: DataFrame,
    configs: DataFrame,
    catalog: DataFrame,
    model_dir: str,
    frequency_threshold: int = DEFAULT_SPEC.frequency_threshold,
    l2: float = DEFAULT_L2,
) -> DataFrame:
    """Train and export one model per configuration, using exactly the factors listed in its JSON.

    Default factors are not added: clicks and revenue are outcomes and would cause label leakage.
    Factors map to features by position, so a configuration's first categorical factor is the
    bundle's first categorical feature. The bundle's ``factors`` table and the returned summary
    record this mapping. Invalid lines and files missing a listed factor are written to the
    bundle's quarantine.
    """
    feature_catalog = catalog.where(f"factor <> '{LABEL_FACTOR}'")
    config_factors = checkpoint(
        select_valid_rows(
            group_factors_by_kind(parse_configs(configs, defaults=()), feature_catalog)
        ).join(
            report_lines.where("line_no = 0").select("config_id").distinct(),
            "config_id",
            "semi",
        )
    )
    spec = _build_superset_spec(config_factors, frequency_threshold)
    parsed = materialize(_parse_factor_fields(report_lines, config_factors, spec))

    rows = weight_conversions(
        select_valid_rows(parsed).where(f"{spec.label} >= 0"), spec.label
    )
    transform = Transform.fit(rows.where("split = 'train'"), spec, BY_CONFIG, "copies")
    # Missing numeric values get a bucket, but factors absent from the configuration must not.
    masked_slot_exprs = {
        slot_column(name): f"IF({position} < {kind}_count, {slot_column(name)}, NULL)"
        for kind, names in (("integer", spec.integers), ("float", spec.floats))
        for position, name in enumerate(names)
    }
    slots = with_expressions(
        with_slots(transform.encode(rows), spec), masked_slot_exprs
    )
    patterns = count_slot_patterns(slots, spec, [*BY_CONFIG, "split"], "copies")
    rejected_rows = rejected(parsed, "file_id", "line_no", "config_id")
    summary = export_models_with_summary(
        train_per_group(patterns, spec, BY_CONFIG, l2),
        transform,
        model_dir,
        wanted=report_lines,
        reports={"factors": config_factors, QUARANTINE_FOLDER: rejected_rows},
    )
    return summary.join(config_factors, "config_id")


def score_configured_reports(report_lines: DataFrame, model_dir: str) -> DataFrame:
    """Score report lines with the models exported by :func:`train_configured_models`.

    Returns a ``probability`` for every valid line whose configuration has a model.
    """
    spark = report_lines.sparkSession
    model = load_model(spark, model_dir)
    config_factors, summary = (
        load_report(spark, model_dir, name, model.export_id)
        for name in ("factors", "summary")
    )
    rows = _parse_factor_fields(
        report_lines, config_factors.join(summary, "config_id", "semi"), model.spec
    )
    return model.score(select_valid_rows(rows)).selectExpr(
        "file_id",
        "line_no",
        "config_id",
        f"{model.spec.label} AS {LABEL_FACTOR}",
        "probability",
    )


def _build_superset_spec(
    config_factors: DataFrame, frequency_threshold: int
) -> FeatureSpec:
    """Build a spec sized to the maximum factor count of each kind across configurations."""
    max_size_exprs = (
        f"coalesce(max(size({kind}_factors)), 0)" for kind in FACTOR_KINDS
    )
    num_integers, num_floats, num_categoricals = config_factors.selectExpr(
        *max_size_exprs
    ).first()
    first_categorical = 1 + num_integers + num_floats
    return FeatureSpec.from_ranges(
        integers=range(1, 1 + num_integers),
        floats=range(1 + num_integers, first_categorical),
        categoricals=range(first_categorical, first_categorical + num_categoricals),
        frequency_threshold=frequency_threshold,
    )


def _parse_factor_fields(
    lines: DataFrame, config_factors: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Parse each data line into the spec's fields using its file header and configured factors."""
    position_exprs = {"label_column": header_position(string_literal(LABEL_FACTOR))}
    for kind in FACTOR_KINDS:
        position_exprs[f"{kind}_columns"] = (
            f"transform({kind}_factors, name -> {header_position('name')})"
        )
    required_columns_sql = ", ".join(
        [string_array([LABEL_FACTOR]), *(f"{kind}_factors" for kind in FACTOR_KINDS)]
    )
    file_layouts = (
        join_lookup(parse_report_headers(lines), config_factors, BY_CONFIG)
        .where(f"size(array_except(concat({required_columns_sql}), names)) = 0")
        .select("file_id", *aliased_columns({"width": "size(names)", **position_exprs}))
    )

    field_exprs = {spec.label: "get(fields, label_column)"}
    for kind, names in zip(
        FACTOR_KINDS, (spec.integers, spec.floats, spec.categoricals)
    ):
        field_exprs[f"{kind}_count"] = f"size({kind}_columns)"
        for position, name in enumerate(names):
            field_exprs[name] = f"get(fields, get({kind}_columns, {position}))"
    text_rows = split_data_lines(lines, checkpoint(file_layouts)).select(
        "file_id",
        "line_no",
        "config_id",
        "split",
        *aliased_columns({"line_status": "status", **field_exprs}),
    )
    status_expr = "IF(line_status = 'ok', status, line_status)"
    return with_expressions(
        parse_text_fields(text_rows, spec), {"status": status_expr}
    ).drop("line_status")


def export_models_with_summary(
    fit_result: GroupFitResult,
    transform: Transform,
    model_dir: str,
    wanted: DataFrame,
    reports: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Export the models and summary, reporting ids in ``wanted`` without a model as skipped."""
    summary = checkpoint(fit_result.summary)
    skipped = (
        wanted.select("config_id")
        .distinct()
        .join(summary, "config_id", "anti")
        .join(fit_result.skipped, "config_id", "left")
        .fillna({"reason": "no_usable_rows"})
    )
    reports = {**(reports or {}), "summary": summary, "skipped": skipped}
    export_model(Model(transform, fit_result.weights), model_dir, reports=reports)
    return summary
