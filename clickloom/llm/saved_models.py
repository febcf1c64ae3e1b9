"""Save and load trained models so that later batches are evaluated consistently.

Save functions atomically publish a new version under a root path and return its directory. Load
functions accept either a version directory or a root path, which resolves to the latest version.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import SparkSession

from clickloom.llm.decision_list import Condition, DecisionList
from clickloom.llm.lm_scoring import LanguageModel, ModelSize
from clickloom.llm.quality import QualityRules
from clickloom.llm.url_filter import UrlModel
from clickloom.sources import files
from clickloom.sources.versions import publish_version, resolve

QUALITY_FILE = "quality_rules.json"
URL_FILE = "url_model.json"
NETWORK_FILE = "network.json"
COUNTS_TABLE = "word_counts"


def save_quality_rules(spark: SparkSession, rules: QualityRules, root: str) -> str:
    """Save the quality rules as human-readable, editable JSON."""
    payload = asdict(rules)
    payload["learned"]["rules"] = [
        [cond._asdict() for cond in rule] for rule in rules.learned.rules
    ]
    with publish_version(spark, root) as version_dir:
        files.write_text(
            spark, f"{version_dir}/{QUALITY_FILE}", json.dumps(payload, indent=2)
        )
    return version_dir


def load_quality_rules(spark: SparkSession, path: str) -> QualityRules:
    """Load rules saved by :func:`save_quality_rules`."""
    payload = _read_json(spark, path, QUALITY_FILE)
    learned = payload.pop("learned")
    rules = tuple(
        tuple(Condition(**cond) for cond in rule) for rule in learned["rules"]
    )
    return QualityRules(**payload, learned=DecisionList(rules, learned["verdict"]))


def save_url_model(spark: SparkSession, model: UrlModel, root: str) -> str:
    """Save the URL model's weights and bias as JSON."""
    with publish_version(spark, root) as version_dir:
        files.write_text(spark, f"{version_dir}/{URL_FILE}", json.dumps(asdict(model)))
    return version_dir


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    """Load a model saved by :func:`save_url_model`."""
    payload = _read_json(spark, path, URL_FILE)
    return UrlModel(tuple(payload["weights"]), payload["bias"])


def save_language_model(spark: SparkSession, model: LanguageModel, root: str) -> str:
    """Save the network as JSON and the word counts, which grow with the corpus, as Parquet."""
    network = {"size": asdict(model.size), "parameters": model.parameters.tolist()}
    with publish_version(spark, root) as version_dir:
        model.counts.write.parquet(f"{version_dir}/{COUNTS_TABLE}")
        files.write_text(spark, f"{version_dir}/{NETWORK_FILE}", json.dumps(network))
    return version_dir


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by :func:`save_language_model`."""
    version_dir = resolve(spark, path)
    payload = _read_json(spark, version_dir, NETWORK_FILE)
    counts = spark.read.parquet(f"{version_dir}/{COUNTS_TABLE}")
    untrained = LanguageModel.from_counts(counts, ModelSize(**payload["size"]))
    return replace(untrained, parameters=np.array(payload["parameters"], np.float32))


def _read_json(spark: SparkSession, path: str, filename: str) -> dict:
    return json.loads(files.read_text(spark, f"{resolve(spark, path)}/{filename}"))
