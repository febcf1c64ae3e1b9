"""End-to-end tests for the CLI jobs using local files."""

import json

from clickloom import cli
from clickloom.plans import serve
from clickloom.sources import versions
from clickloom.sources.exports import load_model
from tests.helpers import to_multiset, write_file


def test_cli_runs_pipeline_from_reports_to_predictions(spark, tmp_path, capsys):
    def run_cli(*args):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in args])
        return capsys.readouterr().out.strip()

    report = "zone_id geo impressions conversions\n" + "good DE 1 1\nbad DE 1 0\n" * 40
    for name in ("shop_train.tsv", "shop_test.tsv"):
        write_file(tmp_path / "reports" / "shop" / name, report)
    write_file(
        tmp_path / "unlabelled" / "shop" / "test.tsv", "1\tgood\tDE\n1\tbad\tDE\n"
    )

    run_cli("prepare", "@reports", "@logs")
    run_cli("preprocess", "@logs", "@features", "--frequency-threshold", "10")
    metrics = json.loads(
        run_cli("train", "@features", "@model", "--config-id=shop", "--cross=2,3")
    )
    assert (metrics["status"], metrics["examples"], metrics["roc_auc"]) == (
        "exported",
        80,
        1,
    )
    assert (
        metrics["accuracy"]
        == metrics["precision_score"]
        == metrics["recall_score"]
        == 1
    )
    audit_df = spark.read.parquet(f"{run_cli('audit', '@features', '@audit')}/audit")
    assert to_multiset(audit_df.groupBy("status").sum("good_records")) == to_multiset(
        [("ok", 160)]
    )
    run_cli("requests", "@unlabelled", "@requests")
    run_cli("requests", "@unlabelled", "@requests")
    output_dir = run_cli("score", "@requests", "@model", "@predictions")
    predictions_df = serve.read_predictions(spark, output_dir).orderBy(
        "file", "line_no"
    )
    assert [row.predicted_class for row in predictions_df.collect()] == [1, 0]


def test_cli_runs_queries_and_resolves_configs(spark, awkward_dir, out):
    cli.main(["query", "configurations.select_configs", awkward_dir, out])
    assert spark.read.parquet(f"{versions.resolve(spark, out)}/rows").count() == 10
    cli.main(["resolve", f"{awkward_dir}/feature_configs.parquet", out, "--ids", "007"])
    positions_df = spark.read.parquet(f"{versions.resolve(spark, out)}/positions")
    assert to_multiset(positions_df) == to_multiset(
        [("007", "ok", "0,1,2,3", "", "4,5")]
    )


def test_cli_scores_single_config_test_log_with_custom_id_space(spark, tmp_path):
    for config_id in ("shop", "other"):
        for name in ("train.tsv", "eval.tsv"):
            write_file(
                tmp_path / "logs" / config_id / name, "1\t1\ta\tDE\n0\t1\tb\tDE\n" * 100
            )
        write_file(tmp_path / "logs" / config_id / "test.tsv", "1\tb\tDE\n1\ta\tDE\n")
    logs_dir, features_dir, model_dir, scores_dir = (
        f"{tmp_path}/{n}" for n in ("logs", "f", "m", "s")
    )
    cli.main(["preprocess", logs_dir, features_dir, "--config-id=shop", "--with-test"])
    cli.main(["train", features_dir, model_dir, "--config-id=shop", "--id-space=7"])
    cli.main(["score", features_dir, model_dir, scores_dir])
    assert load_model(spark, model_dir).spec.id_space == 7
    actual_df = serve.read_predictions(spark, scores_dir).select(
        "config_id", "line_no", "predicted_class"
    )
    assert to_multiset(actual_df) == to_multiset([("shop", 0, 0), ("shop", 1, 1)])
