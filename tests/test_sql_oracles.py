"""Each job against its reference SQL statement, run by DuckDB on the same tables."""

import pytest

from brindle.plans import cereal, classifier, feed, history, ingest, registry
from compare import assert_same, duck

CASES = [
    (registry.registry_profile, registry.REGISTRY_PROFILE_SQL),
    (registry.owner_counts_attached, registry.ATTACH_GROUP_COUNT_SQL),
    (registry.pure_breed_shares, registry.SHARE_OF_TOTAL_SQL),
    (registry.distinct_counts, registry.DISTINCT_COUNTS_SQL),
    (registry.rows_per_owner, registry.ROWS_PER_OWNER_SQL),
    (registry.row_counts, registry.ROW_COUNTS_SQL),
    (registry.owner_size_histogram, registry.OWNER_SIZE_HISTOGRAM_SQL),
    (registry.all_breed_shares, registry.ALL_BREED_SHARES_SQL),
    (registry.profile_by_snapshot, registry.PROFILE_BY_SNAPSHOT_SQL),
    (registry.profile_by_district, registry.PROFILE_BY_DISTRICT_SQL),
    (registry.selected_columns, registry.SELECTED_COLUMNS_SQL),
    (registry.renamed_birth_year, registry.RENAMED_BIRTH_YEAR_SQL),
    (registry.labrador_or_district_filter, registry.LABRADOR_OR_DISTRICT_SQL),
    (registry.pure_labradors, registry.PURE_LABRADORS_SQL),
    (registry.labelled_rows, registry.LABELLED_ROWS_SQL),
    (registry.first_and_last_snapshot_pairs, registry.SNAPSHOT_PAIRS_SQL),
    (registry.first_arrivals, registry.FIRST_ARRIVALS_SQL),
    (registry.snapshot_changes, registry.SNAPSHOT_CHANGES_SQL),
    (registry.late_row_impact, registry.LATE_ROW_IMPACT_SQL),
    (history.retention_by_cohort, history.RETENTION_SQL),
    (history.owner_history, history.OWNER_HISTORY_SQL),
    (history.age_band_predictors, history.AGE_BAND_PREDICTORS_SQL),
    (ingest.materialized_registry, ingest.MATERIALIZED_REGISTRY_SQL),
    (ingest.deduplicated_registry, ingest.DEDUPLICATED_REGISTRY_SQL),
    (ingest.registry_export_by_snapshot, ingest.EXPORT_BY_SNAPSHOT_SQL),
    (ingest.validated_registry, ingest.VALIDATED_REGISTRY_SQL),
    (ingest.validated_cereals, ingest.VALIDATED_CEREALS_SQL),
    (ingest.registry_current, ingest.REGISTRY_CURRENT_SQL),
    (feed.incremental_ingest, ingest.DEDUPLICATED_REGISTRY_SQL),
    (feed.stream_owner_counts, feed.STREAM_OWNER_COUNTS_SQL),
    (feed.stream_pure_breed_shares, feed.STREAM_PURE_BREED_SHARES_SQL),
    (feed.stream_late_rows, feed.STREAM_LATE_ROWS_SQL),
    (classifier.category_vocabulary, classifier.VOCABULARY_SQL),
    (classifier.label_codes, classifier.LABEL_CODES_SQL),
    (classifier.target_codes, classifier.TARGET_CODES_SQL),
    (classifier.decoded_codes, classifier.DECODED_CODES_SQL),
    (classifier.aligned_codes, classifier.ALIGNED_CODES_SQL),
    (classifier.class_sizes, classifier.CLASS_SIZES_SQL),
    (classifier.exact_split_sides, classifier.EXACT_SPLIT_SQL),
    (classifier.sampled_test_row, classifier.SAMPLED_TEST_ROW_SQL),
    (classifier.softmax_probs, classifier.SOFTMAX_SQL),
    (classifier.predicted_classes, classifier.PREDICTED_CLASSES_SQL),
    (classifier.per_row_losses, classifier.PER_ROW_LOSSES_SQL),
    (classifier.predict_all_rows, classifier.PREDICT_ALL_ROWS_SQL),
    (classifier.fixed_weight_metrics, classifier.FIXED_WEIGHT_METRICS_SQL),
    (classifier.prediction_report, classifier.PREDICTION_REPORT_SQL),
    (classifier.confusion, classifier.CONFUSION_SQL),
    (cereal.nutrition_summary, cereal.NUTRITION_SUMMARY_SQL),
    (cereal.weighted_sides, cereal.WEIGHTED_SIDES_SQL),
    (cereal.assembled_features, cereal.ASSEMBLED_FEATURES_SQL),
    (cereal.isotonic_steps, cereal.ISOTONIC_STEPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql, digits=8)
