"""Every query with a SQL statement returns the same rows as DuckDB running that statement,
on the regular tables and on the odd ones (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from tessera.plans import counts, datasets, models, retrain, reviews, sentiment, vehicles
from tests.oracle import duck, duck_rows, spark_rows

CASES = [
    (vehicles.frame_stride_sample, vehicles.EVERY_FIFTH_FRAME_SQL),
    (vehicles.video_frame_extraction, vehicles.READABLE_FRAMES_BEFORE_FIRST_FAILURE_SQL),
    (vehicles.vehicle_box_filter, vehicles.NAMED_VEHICLE_BOXES_SQL),
    (vehicles.per_frame_class_counts, vehicles.CLASS_COUNTS_PER_READABLE_FRAME_SQL),
    (vehicles.thumbnail_base64, vehicles.FRAME_IMAGE_BASE64_SQL),
    (vehicles.video_vehicle_totals, vehicles.VEHICLES_PER_CAMERA_FROM_SAMPLED_FRAMES_SQL),
    (vehicles.frame_counts_flatten, vehicles.FLATTENED_FRAME_MESSAGES_SQL),
    (vehicles.frame_batch_totals, vehicles.WHOLE_TOPIC_BATCH_TOTALS_SQL),
    (vehicles.frame_batch_dedup, vehicles.FIRST_DELIVERY_PER_FRAME_SQL),
    (vehicles.frame_message_quarantine, vehicles.UNUSABLE_FRAME_MESSAGES_SQL),
    (vehicles.frame_key_redeliveries, vehicles.REDELIVERED_FRAME_KEYS_SQL),
    (vehicles.topic_vehicle_totals, vehicles.TOPIC_CLASS_SUMS_PER_CAMERA_SQL),
    (vehicles.object_detection, vehicles.RECORDED_BOXES_OF_SAMPLED_FRAMES_SQL),
    (counts.per_video_load_check, counts.ROWS_AND_VEHICLES_PER_CAMERA_SQL),
    (counts.per_video_stats_full, counts.WHOLE_TABLE_CLASS_SUMS_PER_CAMERA_SQL),
    (counts.stored_duplicate_frames, counts.FRAMES_STORED_TWICE_SQL),
    (counts.count_table_compaction, counts.EARLIEST_COPY_PER_FRAME_SQL),
    (counts.recent_frames, counts.MOST_RECENT_ROWS_SQL),
    (counts.headline_totals, counts.RECENT_HEADLINE_TOTALS_SQL),
    (counts.class_distribution, counts.RECENT_CLASS_SHARES_SQL),
    (counts.per_video_stats, counts.RECENT_CLASS_SUMS_PER_CAMERA_SQL),
    (counts.count_timeline, counts.RECENT_TIMELINE_SQL),
    (counts.recent_frames_preview, counts.RECENT_PREVIEW_SQL),
    (counts.table_size_freshness, counts.TABLE_SIZE_AND_FRESHNESS_SQL),
    (counts.site_vehicle_totals, counts.VEHICLES_PER_SITE_SQL),
    (counts.hourly_vehicle_counts, counts.HOURLY_VEHICLES_PER_CAMERA_SQL),
    (counts.frame_gap_report, counts.MISSING_SAMPLED_FRAMES_SQL),
    (counts.camera_uptime, counts.CAMERA_UPTIME_SQL),
    (counts.vehicle_dashboard, counts.DASHBOARD_FIGURES_SQL),
    (sentiment.sentiment_sample, sentiment.HASH_ORDERED_SAMPLE_SQL),
    (sentiment.aspect_sentiment_counts, sentiment.SAMPLED_ASPECT_SENTIMENT_COUNTS_SQL),
    (sentiment.overall_sentiment_mix, sentiment.SAMPLED_SENTIMENT_MIX_SQL),
    (sentiment.sentiment_sample_preview, sentiment.LAST_TEN_SAMPLED_ROWS_SQL),
    (sentiment.aspect_sentiment_counts_full, sentiment.ALL_ROWS_ASPECT_SENTIMENT_COUNTS_SQL),
    (sentiment.sentiment_mix_full, sentiment.ALL_ROWS_SENTIMENT_MIX_SQL),
    (sentiment.sentiment_label_audit, sentiment.NON_LABEL_VALUES_SQL),
    (datasets.review_text_clean, datasets.STRIPPED_REVIEW_TEXT_SQL),
    (datasets.label_normalise, datasets.LABEL_CLASS_IDS_SQL),
    (datasets.training_sample, datasets.TRAINING_SAMPLE_ROW_IDS_SQL),
    (datasets.training_data_prepare, datasets.PREPARED_DATASET_SQL),
    (datasets.training_data_quarantine, datasets.LEFT_OUT_ROWS_SQL),
    (datasets.dataset_summary, datasets.PREPARED_DATASET_COUNTS_SQL),
    (models.champion_version, models.SERVING_CHAMPION_SQL),
    (models.aspect_logits, models.CHAMPION_LOGITS_SQL),
    (models.review_labelling, models.CHAMPION_LABELS_SQL),
    (models.prediction_label_alignment, models.CHAMPION_VALIDATION_PAIRS_SQL),
    (models.aspect_confusion_counts, models.CHAMPION_CONFUSION_SQL),
    (models.model_evaluation, models.CHAMPION_EVALUATION_SQL),
    (models.aspect_probabilities, models.CHAMPION_PROBABILITIES_SQL),
    (models.multi_aspect_loss, models.CHAMPION_TRAIN_LOSS_SQL),
    (models.pending_challengers, models.UNDECIDED_VERSIONS_SQL),
    (reviews.review_feed_first_rows, reviews.FIRST_HUNDRED_FEED_LINES_SQL),
    (reviews.review_publish, reviews.REVIEW_MESSAGES_FROM_FEED_SQL),
    (reviews.review_message_decode, reviews.DECODED_REVIEW_MESSAGES_SQL),
    (datasets.training_examples, datasets.PREPARED_EXAMPLES_WITH_VECTORS_SQL),
    (models.model_shape_validation, models.HEAD_PROBLEMS_SQL),
    (models.model_version_table, models.VERSION_REGISTRY_SQL),
    (retrain.champion_challenger_pairing, models.CHAMPION_AND_CHALLENGER_F1_SQL),
    (reviews.review_id_reuse, reviews.REVIEW_ID_REUSE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


# In the odd tables the newest challenger's heads are malformed, which must stop a comparison.
REFUSED_ON_ODD = {"champion_challenger_pairing"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, job, sql):
    if folder.endswith("odd") and job.__name__ in REFUSED_ON_ODD:
        with pytest.raises(ValueError, match="fails head validation"):
            job(spark, folder)
        return
    df = job(spark, folder)
    cols, want = duck_rows(duck(folder), sql)
    assert df.columns == cols
    assert spark_rows(df) == want
