"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the output of the previous stage and the corpus directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import jaccard_join, mixing, quality, queries
from clickloom.session import build_session
from clickloom.sources.versions import publish_version
from clickloom.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    rules = quality.learn_quality_rules(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per connected component.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, queries.MIX_VOLUME, queries.MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the IDs and the decoded text."""
    encoded_df = queries.load_tokenizer(spark).encode(docs, decoded=True)
    return encoded_df.select("doc_id", *queries.token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and publish its result as a new version of the output."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with publish_version(spark, args.output) as version_dir:
        run(spark, args.corpus).write.parquet(f"{version_dir}/tokens")
    print(version_dir)


if __name__ == "__main__":
    main()
