"""Queries for bucketization, slot assignment, feature crosses and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.numeric import bucket_index, geometric_boundaries
from clickloom.functions.sql import aliased_columns, split_codegen_stage
from clickloom.functions.text import is_non_empty, parse_integer
from clickloom.operators import features, profiling
from clickloom.operators.vocabulary import fit_transform
from clickloom.queries import sql_fragments as sql
from clickloom.queries.inputs import read_labeled_split
from clickloom.sources.exports import load_model
from clickloom.sources.tables import read_table
from clickloom.spec import (
    DEFAULT_SPEC,
    MISSING_NUMBER,
    WIDE_SPEC,
    ZONE_BY_COUNTRY,
    cross_name,
    slot_column,
)
from clickloom.workspace import ensure_min_partitions

# A two-way cross, a three-way cross, and the bucketized feature crossed with the first cross.
NESTED_CROSSES = (ZONE_BY_COUNTRY, (1, 2, 3), (1, 4))


def bucketize(
    spark: SparkSession, data_dir: str, boundary_count: int = WIDE_SPEC.boundary_count
) -> DataFrame:
    """Map the wide log's integer features to geometric buckets; unparseable values become null."""
    boundaries = geometric_boundaries(boundary_count)
    integer_exprs = {
        name: f"IF({is_non_empty(name)}, {parse_integer(name)}, {MISSING_NUMBER})"
        for name in WIDE_SPEC.integers
    }
    bucket_exprs = {
        f"bucket_{position}": bucket_index(name, boundaries)
        for position, name in enumerate(integer_exprs, start=1)
    }
    parsed_df = read_table(spark, data_dir, "wide_log").select(
        "example_id", *aliased_columns(integer_exprs)
    )
    return split_codegen_stage(parsed_df, len(bucket_exprs)).select(
        "example_id", *aliased_columns(bucket_exprs)
    )


_WIDE_BUCKETS = ", ".join(
    f"""CASE WHEN coalesce({name}, '') = '' OR {sql.integer(name)} IS NOT NULL
        THEN {sql.bucket(f"({sql.integer(name)})")} END AS bucket_{position}"""
    for position, name in enumerate(WIDE_SPEC.integers, start=1)
)

BUCKETS_SQL = f"SELECT example_id, {_WIDE_BUCKETS} FROM wide_log"


def bound_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slot collisions in the deployed vocabulary, with token and row counts per slot."""
    transform = load_model(spark, data_dir).transform
    return profiling.profile_slot_collisions(
        read_table(spark, data_dir, "click_log"), transform
    )


SLOT_SHARING_SQL = f"""
WITH traffic AS (
    SELECT feature, token, count(*) AS n
    FROM (UNPIVOT click_log ON categorical_feature_2, categorical_feature_3
        INTO NAME feature VALUE token)
    GROUP BY ALL
), folded AS (
    SELECT feature, token, token_index,
        CASE WHEN token_index >= 0 THEN token_index % 10000 END AS slot,
        coalesce(n, 0) AS token_rows
    FROM {sql.DEPLOYED_VOCABULARY} LEFT JOIN traffic USING (feature, token)
)
SELECT folded.*, slot_tokens, slot_rows FROM folded LEFT JOIN (
    SELECT feature, slot, count(*) AS slot_tokens, sum(token_rows)::BIGINT AS slot_rows
    FROM folded GROUP BY ALL) USING (feature, slot)"""


def cross_features(
    spark: SparkSession,
    data_dir: str,
    crosses: Sequence[Sequence[int]] = NESTED_CROSSES,
) -> DataFrame:
    """Return each example's slots and feature cross buckets using the deployed vocabulary."""
    spec = replace(DEFAULT_SPEC, crosses=crosses)
    feature_by_alias = {
        "bucket_1": "int_feature_1",
        "slot_2": "categorical_feature_2",
        "slot_3": "categorical_feature_3",
    } | {name: name for name in map(cross_name, spec.crosses)}
    encoded_df = load_model(spark, data_dir).transform.encode(
        read_table(spark, data_dir, "click_log")
    )
    return features.with_slots(encoded_df, spec).select(
        "example_id",
        *aliased_columns(
            {alias: slot_column(feature) for alias, feature in feature_by_alias.items()}
        ),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each example's sparse vector with the deployed vocabulary and explode its entries."""
    log_df = ensure_min_partitions(read_table(spark, data_dir, "click_log"))
    encoded_df = load_model(spark, data_dir).transform.encode(log_df)
    vectors_df = features.assemble_features(encoded_df, DEFAULT_SPEC)
    return features.explode_active_features(vectors_df, DEFAULT_SPEC, ["example_id"])


ACTIVE_INDICES_SQL = f"""
WITH encoded AS (FROM {sql.encoded("click_log", sql.DEPLOYED_VOCABULARY)})
SELECT example_id, ({sql.bucket("int_feature_1")})::BIGINT AS feature_index,
    'int_feature_1' AS feature
FROM encoded
UNION ALL SELECT example_id, 5 + categorical_feature_2_id % 10000, 'categorical_feature_2'
FROM encoded WHERE categorical_feature_2_id >= 0
UNION ALL SELECT example_id, 10005 + categorical_feature_3_id % 10000, 'categorical_feature_3'
FROM encoded WHERE categorical_feature_3_id >= 0"""


def feature_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training example count and click rate for each feature slot."""
    encoded_df, _ = fit_transform(
        read_labeled_split(spark, data_dir, "train"), DEFAULT_SPEC
    )
    return profiling.feature_click_rates(encoded_df, DEFAULT_SPEC)


CLICK_RATES_SQL = f"""
WITH slots AS (
    SELECT clicked, unnest({DEFAULT_SPEC.features}) AS feature,
        unnest([{sql.bucket("int_feature_1")}, categorical_feature_2_id % 10000,
            categorical_feature_3_id % 10000]) AS slot
    FROM {sql.encoded(sql.TRAIN_ROWS, sql.TRAIN_VOCABULARY)} WHERE clicked IN (0, 1)
)
SELECT feature, slot, count(*) AS examples, sum(clicked)::BIGINT AS positives,
    avg(clicked) AS click_rate, avg(clicked) / (SELECT nullif(avg(clicked), 0) FROM slots) AS lift
FROM slots GROUP BY feature, slot"""
