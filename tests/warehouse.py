"""Build a small test warehouse of edge cases. All values, including corrupt ones, are synthetic."""

import gzip
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.sources.tables import SCHEMAS
from tests.plain_records import (
    ENCODED_TYPES,
    RAW_TYPES,
    example,
    frame_record,
    build_request,
    shard,
)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DOUBLE": pa.float64(),
    "BINARY": pa.binary(),
}

# The last two tokens sort differently by UTF-8 bytes than by UTF-16 code units.
COMMON_TOKENS = ["hot", "hot", "hot", "NA", " ", "～", "\U0001f600"]
ONE_LINE_TOKENS = [
    "",
    "null",
    "007",
    "é",
    "é",
    "a\tb",
    '"',
    'x"y',
    "b\\",
    "#",
    "z" * 2000,
]
TOKENS = COMMON_TOKENS * 6 + ONE_LINE_TOKENS + [None, "two\nlines", "end\r", "\r\n"]
NUMBERS = [None, -(2**63), -1, 0, 1, 1, 1, 2, 2, 3, 2**63 - 1]
NUMBER_TEXTS = ["0", "1", "2", "7"] * 60 + ["", "007", "+4", "-3", str(2**63 - 1)] * 6
BAD_NUMBER_TEXTS = ["2.0", " 1", "NA", str(2**63), "٣", "1e3"]
SPLITS = ["train"] * 12 + ["eval"] * 4 + ["other"]
CONFIG_IDS = ["big"] * 12 + [
    "007",
    "it's a/b=c %2F+",
    "é*",
    "",
    "twice",
    "broken",
    "absent",
]
START = datetime(2024, 3, 4)


def write_table(data_dir, name, rows):
    """Write row tuples to Parquet using the named table's schema."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in fields])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{data_dir}/{name}.parquet")


def build_warehouse(data_dir, **overrides):
    """Write every table, using rows from `overrides` where given and generated rows otherwise."""
    for name in SCHEMAS:
        rows = (
            overrides[name]
            if name in overrides
            else TABLE_GENERATORS[name](random.Random(name))
        )
        write_table(data_dir, name, rows)
    return str(data_dir)


def _quote_field(text, separator):
    needs_quotes = separator in text or text.startswith('"')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _time(rng):
    return START + timedelta(minutes=rng.randrange(21 * 24 * 60))


def _randomly_null(rng, value):
    return None if rng.random() < 0.03 else value


def _generate_click_log(rng):
    for i in range(1500):
        zone, logged_at = rng.choice(TOKENS), _time(rng)
        delivered_at = logged_at + timedelta(days=rng.choice([0, 0, 0, 0, 5, -8]))
        clicked = int(rng.random() < (0.5 if zone == "hot" else 0.15))
        yield (
            (i - 700) * 10**15,
            rng.choice(SPLITS),
            _randomly_null(rng, logged_at),
            delivered_at,
            rng.choice([clicked] * 20 + [None, -1, 2]),
            rng.choice(NUMBERS),
            zone,
            rng.choice(TOKENS),
        )


def _generate_predict_log(rng):
    for i in range(200):
        yield i, _randomly_null(rng, _time(rng)), rng.choice(NUMBERS), *rng.choices(
            TOKENS, k=2
        )


def _generate_log_lines(rng):
    edge_cases = ["", "\t\t\t", '1\t2\t"cut\tXX', '1\t2\t"a"b\tXX', "1\t2", "a\rb"]
    edge_cases += ['"1"\t"2"\t""\t""""']
    for i in range(2500):
        file_name = rng.choice(
            ["train.tsv"] * 6 + ["eval.tsv", "eval.tsv", "test.tsv", "notes.tsv"]
        )
        fields = rng.choices(
            NUMBER_TEXTS + BAD_NUMBER_TEXTS, k=1 if file_name == "test.tsv" else 2
        )
        fields += rng.choices(COMMON_TOKENS * 6 + ONE_LINE_TOKENS, k=2)
        line = "\t".join(_quote_field(text, "\t") for text in fields)
        yield i, rng.choice(CONFIG_IDS), file_name, rng.choice(
            [line] * 100 + edge_cases
        )


def _generate_ad_report(rng):
    for _ in range(900):
        row = (
            rng.choice(CONFIG_IDS),
            rng.choice(SPLITS),
            _randomly_null(rng, START + timedelta(hours=rng.randrange(72))),
            START,
            *rng.choices(NUMBERS, k=2),
            rng.choice([0] * 14 + [1, 1, 1, 2, 5, -2, None]),
            *rng.choices(NUMBERS, k=4),
            *rng.choices(TOKENS, k=3),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])
    yield "only positives", "train", None, START, 1, 1, 150, 0, 0, 1, 1, "NA", None, None
    yield "only refunds", "train", None, START, 1, 1, -1, 0, 0, 1, 1, "NA", None, None


def _generate_report_lines(rng):
    headers = [
        "impressions clicks conversions revenue zone_id geo browser campaign_clicks bid_floor",
        'geo revenue "zone_id" conversions clicks impressions',
        "impressions clicks conversions revenue zone_id geo",
        "impressions clicks conversions revenue geo geo  zone_id",
        "conversions impressions zone_id geo",
        "impressions clicks conversions revenue zone_id",
        'impressions "clicks conversions revenue',
        "5 0 0 0 1071153 BU",
        "",
        None,
    ]
    values_by_column = dict.fromkeys(
        ["geo", "zone_id", "browser"], COMMON_TOKENS + ONE_LINE_TOKENS[:-1]
    ) | {
        "bid_floor": ["0.25", "0.7", "1e1", "", "2"],
        "conversions": ["0"] * 12 + ["1", "1", "2", "007", "+4", "-3", "", "2.0"],
    }
    for file_id, header in enumerate(headers * 4):
        config_id = rng.choice(CONFIG_IDS)
        split = rng.choice(SPLITS)
        columns = (header or "impressions clicks").split(" ")
        lines = [header]
        for _ in range(rng.choice([0, 30, 30, 90])):
            value_pools = (
                values_by_column.get(column, NUMBER_TEXTS + BAD_NUMBER_TEXTS)
                for column in columns
            )
            line = " ".join(_quote_field(rng.choice(pool), " ") for pool in value_pools)
            lines.append(
                rng.choice([line] * 30 + [header or "", "", f"{line} 1", f'"{line}'])
            )
        for line_no, line in enumerate(lines):
            if line is not None:
                yield file_id, line_no, config_id, split, line


def _generate_wide_log(rng):
    for i in range(500):
        raw_counts = rng.choices(
            NUMBER_TEXTS * 3 + [None] * 50 + BAD_NUMBER_TEXTS + ["1\n"], k=12
        )
        label = rng.choice(["0"] * 20 + ["1"] * 10 + ["01", "-1", "?", "", None])
        yield i, rng.choice(SPLITS), label, *raw_counts, None, *rng.choices(
            TOKENS, k=25
        ), None


def _generate_example_shards(rng):
    def generate_records(count):
        for _ in range(count):
            values = [rng.choice([0, 0, 1, -1]), rng.choice(NUMBERS[1:])]
            values += rng.choices([-1, 0, 1, 2, 10_001], k=2)
            features = [*zip(ENCODED_TYPES, values), ("extra", [b"a", b"b"])]
            yield example(dict(rng.sample(features, 5)))

    valid_frames = b"".join(map(frame_record, generate_records(3)))
    zero_features = dict.fromkeys(ENCODED_TYPES, 0)
    contents = [shard(generate_records(count)) for count in (0, 1, 60, 200)] + [
        shard(generate_records(2)) + shard(generate_records(3)),
        b"",
        b"no gzip",
        gzip.compress(valid_frames)[:-3],
        gzip.compress(valid_frames) + b"tail",
        gzip.compress(valid_frames[:-1]),
        gzip.compress(valid_frames + b"\x05"),
        gzip.compress(valid_frames + b"\xff" * 40),
        gzip.compress(valid_frames[:-5] + b"?" + valid_frames[-4:] + valid_frames),
        gzip.compress(valid_frames[:-5] + b"?" + valid_frames[-4:])[:-1],
        shard([*generate_records(2), next(generate_records(1))[:-1]]),
        shard([*generate_records(2), example({"clicked": 1})]),
        shard([*generate_records(2), example(zero_features | {"clicked": [0, 1]})]),
        shard([*generate_records(2), example(zero_features | {"clicked": b"1"})]),
        shard([b""]),
    ]
    prefixes = ("features_train", "features_eval", "Features_eval", "features_predict")
    shard_files = ((prefix, content) for prefix in prefixes for content in contents)
    for i, (prefix, content) in enumerate(shard_files):
        yield i, i % 2, f"{prefix}-{i:05d}.tfrecord.gz", content


def _generate_prediction_requests(rng):
    valid_example = example(dict(zip(RAW_TYPES, [2, b"hot", b"NA"])))
    bodies = [
        None,
        "",
        "[]",
        '{"b64": 1234}',
        '{"b64": null}',
        '{"b64": ""}',
        '{"b64": "%%%%"}',
        '{"b64": "CgA"}',
        build_request(valid_example)[:-1],
        build_request(valid_example) + " x",
        build_request(valid_example).replace('"', "'"),
        f'{{"inner": {build_request(valid_example)}}}',
        '{"tag": [1],\n' + build_request(valid_example)[1:],
        build_request(valid_example[:-1]),
        build_request(example({"int-feature-1": [1, 2]})),
        build_request(example({"int-feature-1": []})),
        build_request(example({"int-feature-1": b"1"})),
        build_request(example({"categorical-feature-2": 7})),
        build_request(example({"categorical-feature-2": b"\xff\xfe", "other": [1, 2]})),
    ]
    for _ in range(80):
        values = [rng.choice(NUMBERS), *rng.choices(TOKENS, k=2)]
        encoded = (
            value.encode() if isinstance(value, str) else value for value in values
        )
        bodies.append(
            build_request(
                example({k: v for k, v in zip(RAW_TYPES, encoded) if v is not None})
            )
        )
    rows = [(i, _randomly_null(rng, _time(rng)), body) for i, body in enumerate(bodies)]
    return rows + rng.choices(rows, k=40)


def _generate_feature_configs(_):
    def build_config_json(*factors):
        return json.dumps({"factors": factors})

    return [
        (
            "big",
            build_config_json(
                "zone_id", "geo", "browser", "campaign_clicks", "bid_floor"
            ),
        ),
        ("007", build_config_json("zone_id", "geo")),
        (
            "it's a/b=c %2F+",
            build_config_json(
                "geo", "geo", None, "Geo", " geo", "", "clicks", "banner_id"
            ),
        ),
        (
            "é*",
            build_config_json(1, True, "1", {"b": 1, "a": ["geo"]}, "région", "proxy"),
        ),
        ("", build_config_json()),
        ("twice", build_config_json("geo")),
        ("twice", build_config_json("geo")),
        ("broken", build_config_json("geo")[:-1]),
        ("trailing", build_config_json("geo") + " x"),
        ("single quotes", "{'factors': ['geo']}"),
        ("nested", '{"previous": {"factors": ["geo"]}}'),
        ("in a list", f"[{build_config_json('geo')}]"),
        ("no list", '{"factors": "geo"}'),
        ("null list", '{"factors": null}'),
        ("null", None),
        (
            "lines",
            '{\n "previous": {"factors": ["proxy"]},\n "factors": [\n  "geo"\n ]\n}',
        ),
    ]


def _generate_factor_catalog(_):
    integers = [
        "impressions",
        "clicks",
        "conversions",
        "revenue",
        "campaign_clicks",
        "banner_id",
    ]
    categoricals = ["zone_id", "banner_id", "geo", "geo", "browser", "proxy", "1"]
    return [
        *((name, "integer") for name in integers),
        ("bid_floor", "float"),
        *((name, "categorical") for name in categoricals),
    ]


def _generate_export_vocabulary(rng):
    tokens = ["hot", "NA", " ", "～", "é", "a\tb", "gone"]
    for export_id in (100, 200, 300, 400):
        for feature in ("categorical_feature_2", "categorical_feature_3"):
            for token, index in zip(
                tokens, rng.sample([0, 1, 2, 9_999, 10_000, 10_001, -1], 7)
            ):
                yield export_id, feature, token, index


def _generate_export_weights(rng):
    features = ("int_feature_1", "categorical_feature_2", "categorical_feature_3")
    for export_id in (100, 200, 300):
        if export_id != 100:
            yield export_id, "bias", 0, -0.5
        for feature in features:
            for slot in rng.sample([0, 1, 2, 3, 4, 9_999], 5):
                yield export_id, feature, slot, rng.randrange(-4, 5) / 4


TABLE_GENERATORS = {
    "click_log": _generate_click_log,
    "predict_log": _generate_predict_log,
    "log_lines": _generate_log_lines,
    "ad_report": _generate_ad_report,
    "report_lines": _generate_report_lines,
    "wide_log": _generate_wide_log,
    "example_shards": _generate_example_shards,
    "prediction_requests": _generate_prediction_requests,
    "feature_configs": _generate_feature_configs,
    "factor_catalog": _generate_factor_catalog,
    "export_vocabulary": _generate_export_vocabulary,
    "export_weights": _generate_export_weights,
}
