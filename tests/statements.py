"""Map each query to its reference DuckDB SQL statement, where one exists."""

from clickloom.queries import (
    configurations,
    evaluation,
    features,
    logs,
    ordering,
    records,
    reports,
    streams,
    vocabularies,
)

STATEMENTS = {
    reports.read_ad_report: reports.TYPED_REPORT_SQL,
    reports.infer_report_schema: reports.COLUMN_TYPES_SQL,
    reports.report_to_click_log: reports.RENAMED_REPORT_SQL,
    reports.expand_conversions: reports.EXPANDED_REPORT_SQL,
    reports.expansion_label_bias: reports.LABEL_BIAS_SQL,
    reports.prepare_click_logs: reports.PREPARED_LOGS_SQL,
    logs.read_click_log: logs.PARSED_LINES_SQL,
    logs.read_unlabeled_log: logs.UNLABELED_LOG_SQL,
    logs.write_click_log: logs.LABELED_LOG_SQL,
    logs.rewrite_tsv: logs.NARROW_LINES_SQL,
    logs.rewrite_wide_log: logs.WIDE_FIELDS_SQL,
    logs.project_wide_log: logs.NARROW_LOGS_SQL,
    logs.conform_schema: logs.CONFORMED_ROWS_SQL,
    logs.profile_wide_log: logs.FIELD_PROFILE_SQL,
    configurations.select_configs: configurations.REQUESTED_CONFIGS_SQL,
    configurations.extract_factors: configurations.FACTOR_LIST_SQL,
    configurations.classify_factors: configurations.FACTOR_KINDS_SQL,
    configurations.resolve_feature_positions: configurations.FEATURE_POSITIONS_SQL,
    configurations.check_report_headers: configurations.HEADER_VERDICTS_SQL,
    configurations.configured_click_logs: configurations.CONFIGURED_LINES_SQL,
    configurations.configured_vocabularies: configurations.CONFIGURED_VOCABULARIES_SQL,
    vocabularies.token_counts: vocabularies.TOKEN_COUNTS_SQL,
    vocabularies.fit_vocabulary: vocabularies.VOCABULARY_SQL,
    vocabularies.save_transform: vocabularies.RELOADED_ENCODING_SQL,
    vocabularies.fit_transform: vocabularies.ENCODED_TRAIN_SQL,
    vocabularies.transform_dataset: vocabularies.ENCODED_EVAL_SQL,
    vocabularies.apply_vocabulary: vocabularies.DEPLOYED_ENCODING_SQL,
    vocabularies.merge_token_counts: vocabularies.MERGED_COUNTS_SQL,
    vocabularies.vocabulary_changes: vocabularies.VOCABULARY_CHANGES_SQL,
    vocabularies.vocabulary_threshold_sweep: vocabularies.THRESHOLD_SWEEP_SQL,
    features.bucketize: features.BUCKETS_SQL,
    features.bound_ids: features.SLOT_SHARING_SQL,
    features.assemble_features: features.ACTIVE_INDICES_SQL,
    features.feature_click_rates: features.CLICK_RATES_SQL,
    ordering.assign_eval_batches: ordering.EVAL_BATCHES_SQL,
    records.preprocess_click_logs: records.ENCODED_LOGS_SQL,
    records.preprocess_wide_log: records.ENCODED_WIDE_LOG_SQL,
    records.write_examples: records.REPORT_EXAMPLES_SQL,
    evaluation.score_raw: evaluation.PREDICTIONS_SQL,
    evaluation.evaluate_classifier: evaluation.HELD_OUT_METRICS_SQL,
    evaluation.compare_exports: evaluation.EXPORT_RANKING_SQL,
    evaluation.evaluate_by_segment: evaluation.SEGMENT_METRICS_SQL,
    evaluation.threshold_curve: evaluation.CURVE_POINTS_SQL,
    evaluation.calibration_by_decile: evaluation.DECILE_CALIBRATION_SQL,
    evaluation.export_score_shift: evaluation.SCORE_SHIFT_SQL,
    evaluation.top_token_contributions: evaluation.TOP_CONTRIBUTIONS_SQL,
    evaluation.serving_drift: evaluation.DRIFT_SQL,
    streams.stream_prepare_click_log: streams.DATED_CLICK_LOG_SQL,
    streams.stream_encode_log: streams.DEPLOYED_LINE_ENCODING_SQL,
    streams.stream_new_frequent_tokens: streams.NEW_TOKENS_SQL,
    streams.stream_hourly_model_quality: streams.HOURLY_QUALITY_SQL,
    streams.stream_unknown_token_rate: streams.UNKNOWN_RATES_SQL,
}
