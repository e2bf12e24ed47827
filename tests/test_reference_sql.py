"""Each job with reference SQL returns the same rows as that SQL run in DuckDB on the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from clickcast.plans import features, ingest, quality, reports, scores, streams, traffic

TABLES = ("impressions", "bid_requests", "model_scores", "interest_categories", "impression_lines")

CASES = {
    "click_rate_by_segment": (reports.click_rate_by_segment, reports.CLICK_RATE_BY_SEGMENT_SQL),
    "click_rate_by_hour": (reports.click_rate_by_hour, reports.CLICK_RATE_BY_HOUR_SQL),
    "click_rate_by_interest": (reports.click_rate_by_interest, reports.CLICK_RATE_BY_INTEREST_SQL),
    "top_publishers_by_clicks": (reports.top_publishers_by_clicks, reports.TOP_PUBLISHERS_BY_CLICKS_SQL),
    "class_balance": (reports.class_balance, reports.CLASS_BALANCE_SQL),
    "interest_mode_mismatch": (reports.interest_mode_mismatch, reports.INTEREST_MODE_MISMATCH_SQL),
    "column_profile": (reports.column_profile, reports.COLUMN_PROFILE_SQL),
    "unseen_categories": (reports.unseen_categories, reports.UNSEEN_CATEGORIES_SQL),
    "category_cardinality": (reports.category_cardinality, reports.CATEGORY_CARDINALITY_SQL),
    "click_rate_by_day": (reports.click_rate_by_day, reports.CLICK_RATE_BY_DAY_SQL),
    "key_skew_report": (reports.key_skew_report, reports.KEY_SKEW_REPORT_SQL),
    "category_shift": (reports.category_shift, reports.CATEGORY_SHIFT_SQL),
    "category_shift_by_day": (reports.category_shift_by_day, reports.CATEGORY_SHIFT_BY_DAY_SQL),
    "click_rate_by_exposure": (reports.click_rate_by_exposure, reports.CLICK_RATE_BY_EXPOSURE_SQL),
    "score_stability": (scores.score_stability, scores.SCORE_STABILITY_SQL),
    "metrics_by_segment": (scores.metrics_by_segment, scores.METRICS_BY_SEGMENT_SQL),
    "frequent_categories_approx": (quality.frequent_categories_approx, quality.FREQUENT_CATEGORIES_APPROX_SQL),
    "normalize_os": (features.normalize_os, features.NORMALIZE_OS_SQL),
    "encode_label": (features.encode_label, features.ENCODE_LABEL_SQL),
    "bid_floor_band": (features.bid_floor_band, features.BID_FLOOR_BAND_SQL),
    "hour_of_day": (features.hour_of_day, features.HOUR_OF_DAY_SQL),
    "banner_size_class": (features.banner_size_class, features.BANNER_SIZE_CLASS_SQL),
    "fill_media": (features.fill_media, features.FILL_MEDIA_SQL),
    "interest_flags": (features.interest_flags, features.INTEREST_FLAGS_SQL),
    "interest_flags_token": (features.interest_flags_token, features.INTEREST_FLAGS_TOKEN_SQL),
    "clean_impressions": (features.clean_impressions_job, features.CLEAN_IMPRESSIONS_SQL),
    "select_class_rows": (features.select_class_rows, features.SELECT_CLASS_ROWS_SQL),
    "class_weights": (features.class_weights, features.CLASS_WEIGHTS_SQL),
    "category_dictionary": (features.category_dictionary, features.CATEGORY_DICTIONARY_SQL),
    "category_dictionary_capped": (features.category_dictionary_capped, features.CATEGORY_DICTIONARY_CAPPED_SQL),
    "index_categories": (features.index_categories, features.INDEX_CATEGORIES_SQL),
    "assemble_features": (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    "scoring_features": (features.scoring_features, features.SCORING_FEATURES_SQL),
    "outcome_counts": (scores.outcome_counts, scores.OUTCOME_COUNTS_SQL),
    "confusion_matrix": (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    "accuracy": (scores.accuracy, scores.ACCURACY_SQL),
    "per_label_metrics": (scores.per_label_metrics, scores.PER_LABEL_METRICS_SQL),
    "weighted_metrics": (scores.weighted_metrics, scores.WEIGHTED_METRICS_SQL),
    "rmse": (scores.rmse, scores.RMSE_SQL),
    "threshold_metrics": (scores.threshold_metrics, scores.THRESHOLD_METRICS_SQL),
    "roc_curve": (scores.roc_curve, scores.ROC_CURVE_SQL),
    "roc_auc": (scores.roc_auc, scores.ROC_AUC_SQL),
    "pr_auc": (scores.pr_auc, scores.PR_AUC_SQL),
    "evaluation_report": (scores.evaluation_report, scores.EVALUATION_REPORT_SQL),
    "calibration_by_score_bucket": (scores.calibration_by_score_bucket, scores.CALIBRATION_BY_SCORE_BUCKET_SQL),
    "orphan_scores": (scores.orphan_scores, scores.ORPHAN_SCORES_SQL),
    "attach_predictions": (scores.attach_predictions, scores.ATTACH_PREDICTIONS_SQL),
    "export_labelled": (scores.export_labelled, scores.EXPORT_LABELLED_SQL),
    "export_unlabelled": (scores.export_unlabelled, scores.EXPORT_UNLABELLED_SQL),
    "dedupe_impressions": (quality.dedupe_impressions, quality.DEDUPE_IMPRESSIONS_SQL),
    "ingest_impression_lines": (ingest.ingest_impression_lines, ingest.INGEST_IMPRESSION_LINES_SQL),
    "load_landing_feed": (ingest.load_landing_feed, ingest.LOAD_LANDING_FEED_SQL),
    "landing_completeness": (ingest.landing_completeness, ingest.LANDING_COMPLETENESS_SQL),
    "history_features": (traffic.history_features, traffic.HISTORY_FEATURES_SQL),
    "screen_robot_users": (traffic.screen_robot_users, traffic.SCREEN_ROBOT_USERS_SQL),
    "conflicting_impressions": (quality.conflicting_impressions, quality.CONFLICTING_IMPRESSIONS_SQL),
    "stream_model_monitor": (streams.stream_model_monitor, streams.STREAM_MODEL_MONITOR_SQL),
    "validate_impressions": (quality.validate_impressions, quality.VALIDATE_IMPRESSIONS_SQL),
}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "__float__") and not isinstance(value, (bool, int)):
        return round(float(value), 6)
    return value


def as_rows(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    df = job(spark, folder)
    got = as_rows(df.collect())
    expected = as_rows(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
