"""Run one corpus job. Inputs are Parquet tables, or the output of an earlier job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (
    jaccard_join,
    licenses,
    lm_scoring,
    mixing,
    quality,
    saved_models,
    sharding,
    url_filter,
    warc,
)
from clickloom.llm.bpe import Tokenizer
from clickloom.llm.fingerprints import SyncmerConfig
from clickloom.llm.shingles import ShingleSimilarity
from clickloom.session import build_session
from clickloom.sources import files
from clickloom.sources.versions import PUBLISHED_MARKER, publish_version, resolve

ROWS_FOLDER = "rows"


class Jobs:
    """CLI commands. Each public method publishes under ``output`` and returns the version path."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def learn_quality(
        self, docs: str, labels: str, output: str, max_examples: int = 20_000
    ) -> str:
        """Learn quality rules from documents and a (doc_id, quality) label table."""
        input_dfs = self._read(docs), self._read(labels)
        rules = quality.learn_quality_rules(*input_dfs, max_examples=max_examples)
        return saved_models.save_quality_rules(self._spark, rules, output)

    def filter_quality(self, docs: str, rules: str, output: str) -> str:
        """Filter out low-quality documents using saved quality rules."""
        loaded_rules = saved_models.load_quality_rules(self._spark, rules)
        return self._write(
            quality.drop_low_quality(self._read(docs), loaded_rules), output
        )

    def deduplicate(
        self, docs: str, output: str, words: int = 5, percent: int = 80
    ) -> str:
        """Keep one document from each cluster of near-duplicates."""
        deduped_df = jaccard_join.drop_near_duplicates(
            self._read(docs), ShingleSimilarity(words, percent)
        )
        return self._write(deduped_df, output)

    def mix(
        self,
        docs: str,
        weights: str,
        output: str,
        volume: float = 1.0,
        max_epochs: float = 2.0,
    ) -> str:
        """Upsample or downsample documents to match a (source, weight) table."""
        mixed_df = mixing.mix(self._read(docs), self._read(weights), volume, max_epochs)
        return self._write(mixed_df, output)

    def tokenize(self, docs: str, ranks: str, output: str) -> str:
        """Tokenize documents using a byte-level BPE rank file."""
        return self._write(
            Tokenizer.from_file(self._spark, ranks).encode(self._read(docs)), output
        )

    def train_lm(
        self, docs: str, output: str, hidden: int = 16, words: int = 384
    ) -> str:
        """Train a recurrent language model on all documents."""
        size = lm_scoring.ModelSize(hidden, words)
        model = lm_scoring.train_language_model(self._read(docs), size)
        return saved_models.save_language_model(self._spark, model, output)

    def score_lm(self, docs: str, model: str, output: str) -> str:
        """Score documents with a saved language model."""
        loaded_model = saved_models.load_language_model(self._spark, model)
        return self._write(loaded_model.score(self._read(docs)), output)

    def train_urls(self, labelled: str, output: str, l2: float = 1.0) -> str:
        """Train a URL classifier on a (url, blocked) table."""
        model = url_filter.train_url_model(self._read(labelled), l2=l2)
        return saved_models.save_url_model(self._spark, model, output)

    def judge_urls(
        self, pages: str, model: str, output: str, threshold: float = 0.5
    ) -> str:
        """Add a saved URL classifier's prediction to each page."""
        loaded_model = saved_models.load_url_model(self._spark, model)
        predictions_df = url_filter.judge_urls(
            self._read(pages), loaded_model, threshold=threshold
        )
        return self._write(predictions_df, output)

    def scan_licenses(self, docs: str, output: str, threshold: float = 0.8) -> str:
        """Detect the licenses declared in each document."""
        return self._write(
            licenses.scan_licenses(self._read(docs), threshold=threshold), output
        )

    def fingerprint(self, docs: str, output: str) -> str:
        """Compute a closed-syncmer fingerprint for each document."""
        fingerprint = SyncmerConfig().fingerprint(F.col("text")).alias("fingerprint")
        return self._write(self._read(docs).select("doc_id", fingerprint), output)

    def shard(self, docs: str, links: str, output: str, shards: int = 24) -> str:
        """Write balanced shards that co-locate linked (doc_id, neighbour_id) pairs."""
        docs_df = self._read(docs)
        assignments_df = sharding.assign_shards(
            docs_df.select("doc_id"), self._read(links), shards
        )
        with publish_version(self._spark, output) as version_dir:
            sharding.write_shards(
                docs_df, assignments_df, f"{version_dir}/{ROWS_FOLDER}"
            )
        return version_dir

    def write_warc(self, pages: str, output: str) -> str:
        """Write pages to WARC files, using revisit records for duplicate payloads."""
        with publish_version(self._spark, output) as version_dir:
            warc.write_warc(self._read(pages), version_dir)
        return version_dir

    def read_warc(self, archives: str, output: str) -> str:
        """Parse a directory of WARC files into a table of records."""
        return self._write(
            warc.read_warc(self._spark, resolve(self._spark, archives)), output
        )

    def _read(self, path: str) -> DataFrame:
        return read_output(self._spark, path)

    def _write(self, df: DataFrame, output: str) -> str:
        with publish_version(self._spark, output) as version_dir:
            df.write.parquet(f"{version_dir}/{ROWS_FOLDER}")
        return version_dir


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's published output at ``path``, falling back to a plain Parquet table."""
    resolved_dir = resolve(spark, path)
    is_published = files.exists(spark, f"{resolved_dir}/{PUBLISHED_MARKER}")
    return spark.read.parquet(
        f"{resolved_dir}/{ROWS_FOLDER}" if is_published else resolved_dir
    )


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job: paths are positional, parameters with defaults are options."""
    parser = argparse.ArgumentParser(prog="clickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in vars(Jobs).items():
        if name.startswith("_"):
            continue
        command = subparsers.add_parser(name.replace("_", "-"), help=job.__doc__)
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if (default := parameter.default) is parameter.empty:
                command.add_argument(parameter.name)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, type=type(default), default=default, help="%(default)s"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its published output directory."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    print(job(Jobs(build_session("clickloom-llm")), **arguments))
