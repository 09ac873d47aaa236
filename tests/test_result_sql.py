"""Each query against its result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql
from ledgerscore.plans import evaluation, features, modelling, profiling, requests, scorecard_flow, streams, woe

CASES = [
    (features.parse_payments, features.PARSE_PAYMENTS_SQL),
    (features.validate_transactions, features.VALIDATE_TRANSACTIONS_SQL),
    (features.rfms_fixed_date, features.RFMS_FIXED_DATE_SQL),
    (features.incremental_rfms_job, features.RFMS_FIXED_DATE_SQL),
    (features.rfms_snapshot, features.RFMS_SNAPSHOT_SQL),
    (features.rfms_per_customer, features.RFMS_PER_CUSTOMER_SQL),
    (features.last_transaction_features, features.LAST_TRANSACTION_FEATURES_SQL),
    (features.model_features_table, features.MODEL_FEATURES_TABLE_SQL),
    (features.rfms_zscores, features.RFMS_ZSCORES_SQL),
    (features.score_quantile, features.SCORE_QUANTILE_SQL),
    (features.quantile_proxy_label, features.QUANTILE_PROXY_LABEL_SQL),
    (features.class_balance, features.CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)

WOE_CASES = [
    (woe.quantile_bins, woe.QUANTILE_BINS_SQL),
    (woe.equal_width_bins, woe.EQUAL_WIDTH_BINS_SQL),
    (woe.bin_counts, woe.BIN_COUNTS_SQL),
    (woe.bin_shares, woe.BIN_SHARES_SQL),
    (woe.woe_table, woe.WOE_TABLE_SQL),
    (woe.feature_information_value, woe.FEATURE_INFORMATION_VALUE_SQL),
    (woe.woe_transform, woe.WOE_TRANSFORM_SQL),
    (woe.raw_to_points_scoring, woe.RAW_TO_POINTS_SCORING_SQL),
    (woe.coefficient_load_check, woe.COEFFICIENT_LOAD_CHECK_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", WOE_CASES, ids=[q.__name__ for q, _ in WOE_CASES])
def test_binning_matches_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)

EVAL_CASES = [
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.cumulative_class_shares, evaluation.CUMULATIVE_CLASS_SHARES_SQL),
    (evaluation.auc, evaluation.AUC_SQL),
    (evaluation.gini, evaluation.GINI_SQL),
    (evaluation.ks_roc, evaluation.KS_ROC_SQL),
    (evaluation.ks_cumulative, evaluation.KS_CUMULATIVE_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.precision, evaluation.PRECISION_SQL),
    (evaluation.recall, evaluation.RECALL_SQL),
    (evaluation.f1_score, evaluation.F1_SCORE_SQL),
    (evaluation.evaluation_report, evaluation.EVALUATION_REPORT_SQL),
    (evaluation.risk_levels, evaluation.RISK_LEVELS_SQL),
    (evaluation.run_log_summary, evaluation.RUN_LOG_SUMMARY_SQL),
    (evaluation.best_model, evaluation.BEST_MODEL_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", EVAL_CASES, ids=[q.__name__ for q, _ in EVAL_CASES])
def test_evaluation_matches_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)

PROFILE_CASES = [
    (profiling.dataset_counts, profiling.DATASET_COUNTS_SQL),
    (profiling.missing_profile, profiling.MISSING_PROFILE_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.top_categories, profiling.TOP_CATEGORIES_SQL),
    (profiling.transactions_per_customer, profiling.TRANSACTIONS_PER_CUSTOMER_SQL),
    (profiling.top_customers, profiling.TOP_CUSTOMERS_SQL),
    (profiling.frequency_histogram, profiling.FREQUENCY_HISTOGRAM_SQL),
    (profiling.describe_amount, profiling.DESCRIBE_AMOUNT_SQL),
    (profiling.boxplot_stats, profiling.BOXPLOT_STATS_SQL),
    (profiling.date_span, profiling.DATE_SPAN_SQL),
    (profiling.payments_preview, profiling.PAYMENTS_PREVIEW_SQL),
    (profiling.time_ordered_payments, profiling.TIME_ORDERED_PAYMENTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PROFILE_CASES, ids=[q.__name__ for q, _ in PROFILE_CASES])
def test_profile_matches_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)

REQUEST_CASES = [
    (requests.risk_request_validation, requests.RISK_REQUEST_VALIDATION_SQL),
    (requests.request_features, requests.REQUEST_FEATURES_SQL),
    (requests.scorecard_request_scoring, requests.SCORECARD_REQUEST_SCORING_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", REQUEST_CASES, ids=[q.__name__ for q, _ in REQUEST_CASES])
def test_requests_match_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)

MODELLING_CASES = [
    (modelling.balanced_weights, modelling.BALANCED_WEIGHTS_SQL),
    (modelling.standard_scale, modelling.STANDARD_SCALE_SQL),
    (modelling.one_hot_calendar, modelling.ONE_HOT_CALENDAR_SQL),
    (modelling.design_matrix, modelling.DESIGN_MATRIX_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", MODELLING_CASES, ids=[q.__name__ for q, _ in MODELLING_CASES])
def test_modelling_inputs_match_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)

STREAM_CASES = [
    (streams.stream_rfms_state, streams.RFMS_STATE_SQL),
    (streams.stream_scorecard_points, woe.RAW_TO_POINTS_SCORING_SQL),
    (streams.stream_scorecard_scoring, requests.SCORECARD_REQUEST_SCORING_SQL),
    (streams.stream_request_validation, requests.RISK_REQUEST_VALIDATION_SQL),
    (streams.stream_payments_ingest, features.VALIDATE_TRANSACTIONS_SQL),
    (streams.stream_score_aging_job, streams.SCORE_AGING_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
def test_stream_final_state_matches_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)

JOB_CASES = [
    (scorecard_flow.scorecard_features_job, scorecard_flow.SCORECARD_FEATURES_JOB_SQL),
    (scorecard_flow.woe_encoding_job, scorecard_flow.WOE_ENCODING_JOB_SQL),
    (scorecard_flow.points_from_fitted_woe, scorecard_flow.POINTS_FROM_FITTED_WOE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", JOB_CASES, ids=[q.__name__ for q, _ in JOB_CASES])
def test_scorecard_jobs_match_result_sql(spark, data_root, dataset, query, sql):
    data_dir = f"{data_root}/{dataset}"
    compare_with_sql(query(spark, data_dir), sql, data_dir)
