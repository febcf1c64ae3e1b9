"""End-to-end tests that chain CLI commands through their output paths."""

import os

import pytest

from clickloom.llm import cli, queries
from tests.llm.corpus import documents, mutate_text, generate_text


@pytest.fixture
def store(spark, tmp_path):
    def write_table(name, data, columns=None):
        df = spark.createDataFrame(data, columns) if columns else data
        df.coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *inputs, options=()):
        cli.main([command, *inputs, str(tmp_path / command), *options])
        return str(tmp_path / command)

    return run_command


def read_sorted_column(spark, path, column):
    return sorted(row[column] for row in cli.read_output(spark, path).collect())


def test_documents_are_filtered_mixed_sharded_and_tokenized(spark, store, run):
    texts = [
        generate_text(0, 200),
        mutate_text(generate_text(0, 200), 0, 1),
        generate_text(1, 200),
        "too short",
        None,
    ]
    docs_path = store("docs", documents(spark, texts))
    rules_path = run(
        "learn-quality", docs_path, store("labels", [(0, 1)], ["doc_id", "quality"])
    )
    deduplicated_path = run("deduplicate", run("filter-quality", docs_path, rules_path))
    weights_path = store("weights", [("web", 1.0)], ["source", "weight"])
    mixed_path = run("mix", deduplicated_path, weights_path, options=["--volume", "2"])
    links_path = store("links", [(0, 2)], ["doc_id", "neighbour_id"])
    shards_path = run("shard", mixed_path, links_path, options=["--shards", "2"])
    assert read_sorted_column(spark, shards_path, "shard") == [0, 0, 1, 1]
    tokens_path = run(
        "tokenize", shards_path, f"{os.environ['TOKENIZER_DIR']}/{queries.RANK_FILE}"
    )
    assert read_sorted_column(spark, tokens_path, "doc_id") == [0, 0, 2, 2]


def test_documents_are_scored_license_scanned_and_fingerprinted(spark, store, run):
    docs_path = store("docs", documents(spark, ["Released under the MIT License."]))
    model_path = run("train-lm", docs_path, options=["--hidden", "2"])
    assert read_sorted_column(
        spark, run("score-lm", docs_path, model_path), "n_known"
    ) == [6]
    assert read_sorted_column(spark, run("scan-licenses", docs_path), "license") == [
        "MIT"
    ]
    assert all(read_sorted_column(spark, run("fingerprint", docs_path), "fingerprint"))


def test_warc_round_trip_and_url_classification(spark, store, run):
    # Fictitious sites.
    urls = ["https://casino.example.com/", "https://library.example.com/"]
    pages_path = store(
        "pages",
        [(i, url, "<p>") for i, url in enumerate(urls)],
        ["page_id", "url", "html"],
    )
    model_path = run(
        "train-urls",
        store("labelled", list(zip(urls, [True, False])), ["url", "blocked"]),
    )
    verdicts_path = run(
        "judge-urls", run("read-warc", run("write-warc", pages_path)), model_path
    )
    verdicts = dict(
        cli.read_output(spark, verdicts_path).select("url", "verdict").collect()
    )
    assert verdicts == dict(zip(urls, ["block", "allow"]))
