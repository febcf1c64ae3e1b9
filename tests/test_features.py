"""Test feature specs, vocabularies, conversions, factors and sparse features on handwritten rows."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.linalg import SparseVector

from clickloom import DEFAULT_SPEC, WIDE_SPEC, FeatureSpec
from clickloom.operators import features
from clickloom.operators.conversions import expand_conversions
from clickloom.operators.vocabulary import Transform
from clickloom.plans.configurations import resolve_feature_positions, validate_configs
from clickloom.queries.features import cross_features
from clickloom.sources.quarantine import read_quarantine
from clickloom.sources.tables import build_default_catalog, read_configs
from clickloom.sources.transforms import load_schemas, load_transform, save_transform
from tests import plain_model as model
from tests.helpers import to_multiset, read_table_rows

SINGLE_CATEGORICAL_SPEC = FeatureSpec(
    integers=(), categoricals=("ad-zone",), frequency_threshold=2
)


@pytest.fixture
def zones(spark):
    tokens = [*"aaabbccd", "", "", "", "", None]
    return spark.createDataFrame([(token,) for token in tokens], "`ad-zone` STRING")


def test_spec_width_construction_and_json_round_trip():
    assert DEFAULT_SPEC.width == 20_005
    assert replace(DEFAULT_SPEC, crosses=[(2, 3)]).width == 1_020_005
    assert FeatureSpec.from_ranges([1], [2, 3]) == DEFAULT_SPEC
    crossed_spec = replace(WIDE_SPEC, crosses=[(14, 15), (1, 40)])
    assert FeatureSpec.from_json(crossed_spec.to_json()) == crossed_spec


@pytest.mark.parametrize(
    "settings",
    [
        {"crosses": [(1, 4)]},
        {"crosses": [(2,)]},
        {"integers": ["bias"]},
        {"label": "a.b"},
        {"id_space": 0},
    ],
)
def test_rejects_invalid_specs(settings):
    with pytest.raises(ValueError):
        FeatureSpec(**settings)


@pytest.mark.parametrize(
    ("keep_empty", "ids"),
    [
        (False, {"a": 0, "c": 1, "b": 2, "d": -1, "": -1, None: -1}),
        (True, {"": 0, None: 0, "a": 1, "c": 2, "b": 3, "d": -1}),
    ],
)
def test_assigns_ids_by_descending_count_then_token(zones, keep_empty, ids):
    transform = Transform.fit(
        zones, replace(SINGLE_CATEGORICAL_SPEC, keep_empty=keep_empty)
    )
    assert (
        dict(transform.encode(zones.selectExpr("*", "`ad-zone` AS raw")).collect())
        == ids
    )


@pytest.mark.parametrize("threshold", [2, 1000])
def test_transform_round_trips_including_empty_vocabulary(spark, zones, out, threshold):
    spec = replace(SINGLE_CATEGORICAL_SPEC, frequency_threshold=threshold)
    fitted = Transform.fit(zones, spec)
    save_transform(fitted, out)
    loaded = load_transform(spark, out)
    assert loaded.spec == spec
    assert load_schemas(spark, out) == (spec.raw_schema(), spec.encoded_schema())
    assert to_multiset(loaded.vocabulary) == to_multiset(fitted.vocabulary)
    assert to_multiset(loaded.encode(zones)) == to_multiset(fitted.encode(zones))


def test_bucket_and_slot_boundary_values(spark):
    def compute_slots(values, column, operator, *args):
        df = spark.createDataFrame([(value,) for value in values], f"{column} BIGINT")
        return [row.x_slot for row in operator(df, ["x"], *args).collect()]

    values = [None, -1, 0, 1, 2, 3, 100]
    assert compute_slots(values, "x", features.bucketize) == [0, 0, 0, 2, 3, 4, 4]
    assert compute_slots(values, "x", features.bucketize, 40) == [0, 0, 0, 2, 3, 4, 12]
    assert compute_slots(values, "x", features.bucketize, [3, 0]) == [
        0,
        0,
        1,
        1,
        1,
        2,
        2,
    ]
    assert compute_slots([-1, 0, 9_999, 10_000], "x_id", features.assign_id_slots) == [
        None,
        0,
        9_999,
        0,
    ]


def test_vector_size_matches_spec_width(spark):
    rows = [(1, 2, 7, -1), (0, -1, -1, 19_999)]
    encoded_df = spark.createDataFrame(rows, DEFAULT_SPEC.encoded_schema())
    assembled_df = features.assemble_features(encoded_df, DEFAULT_SPEC)
    assert [row.features for row in assembled_df.collect()] == [
        SparseVector(20_005, {3: 1, 12: 1}),
        SparseVector(20_005, {0: 1, 20_004: 1}),
    ]
    small_spec = replace(
        DEFAULT_SPEC, boundary_count=1, id_space=1, crosses=[(1, 2)], cross_buckets=1
    )
    active_df = features.explode_active_features(
        features.assemble_features(encoded_df, small_spec), small_spec, ["clicked"]
    )
    assert to_multiset(active_df.drop("feature")) == to_multiset(
        [(1, 1), (1, 2), (1, 4), (0, 0), (0, 3)]
    )


def test_cross_hashes_are_deterministic_and_evenly_distributed(spark, data_dir):
    token_ids, _ = model.deployed(data_dir)
    raw_by_id = {
        row["example_id"]: row for row in read_table_rows(data_dir, "click_log")
    }
    rows = cross_features(spark, data_dir).collect()
    assert sorted(row.example_id for row in rows) == sorted(raw_by_id)
    for row in rows:
        slots = dict(model.get_active_slots(raw_by_id[row.example_id], token_ids))
        assert row[1:4] == tuple(map(slots.get, DEFAULT_SPEC.features))
    for cross_index, input_indices in enumerate([(2, 3), (1, 2, 3), (1, 4)], start=4):
        buckets = {}
        for row in rows:
            values = tuple(row[index] for index in input_indices)
            assert (row[cross_index] is None) == (None in values)
            if None not in values:
                assert buckets.setdefault(values, row[cross_index]) == row[cross_index]
        assert all(0 <= bucket < 1_000_000 for bucket in buckets.values())
        assert (
            len(set(buckets.values()))
            >= 0.98e6 * (1 - math.exp(-len(buckets) / 1e6)) - 2
        )


@pytest.mark.parametrize(("extra_copy", "extra"), [(True, 1), (False, 0)])
def test_conversion_expansion_is_uncapped(spark, extra_copy, extra):
    counts = [None, -2, 0, 1, 2, 3, 9_999, 10_000, 10_001, 30_000]
    report_df = spark.createDataFrame(
        [(n, n) for n in counts], "original BIGINT, conversions BIGINT"
    )
    expected = [(n, n, 0) for n in counts[:4]]
    expected += [
        (n, 1, copy_index) for n in counts[4:] for copy_index in range(n + extra)
    ]
    assert to_multiset(
        expand_conversions(report_df, extra_copy=extra_copy)
    ) == to_multiset(expected)


def test_resolves_positions_for_requested_ids_only(spark, out):
    config_json = '{"factors": ["zone_id", "unknown", "geo", "clicks"]}'
    config_rows = [("it's", config_json), ("other", config_json), ("bad", "{")]
    config_rows += [("two", "{}"), ("two", config_json)]
    spark.createDataFrame(config_rows, ["id", "value"]).write.parquet(f"{out}/stored")
    configs_df = read_configs(spark, f"{out}/stored")
    catalog_df = build_default_catalog(spark)
    assert to_multiset(
        resolve_feature_positions(configs_df, catalog_df, ["it's", "bad", "absent"])
    ) == to_multiset(
        [("it's", "ok", "0,1,2,3,7", "", "4,6"), ("bad", "invalid", None, None, None)]
    )
    validate_configs(configs_df, out)
    assert to_multiset(read_quarantine(spark, out)) == to_multiset(
        [("bad", "invalid"), ("two", "duplicate")]
    )
