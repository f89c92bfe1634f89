"""Readings jobs agree with their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import readings as jobs
from tessera.plans import readings_sql as sql
from tests.oracle import assert_matches

CASES = [
    ("clean_readings", sql.CLEAN_READINGS_SQL),
    ("value_quarantine", sql.VALUE_QUARANTINE_SQL),
    ("value_filter_loss", sql.VALUE_FILTER_LOSS_SQL),
    ("path_parts", sql.PATH_PARTS_SQL),
    ("classify_features", sql.CLASSIFY_FEATURES_SQL),
    ("grouped_readings", sql.GROUPED_READINGS_SQL),
    ("dedup_readings", sql.DEDUP_READINGS_SQL),
    ("feature_matrix", sql.FEATURE_MATRIX_SQL),
    ("feature_conflicts", sql.FEATURE_CONFLICTS_SQL),
    ("search_features", sql.SEARCH_FEATURES_SQL),
    ("entity_slices", sql.ENTITY_SLICES_SQL),
    ("feature_lists", sql.FEATURE_LISTS_SQL),
    ("machine_daily_files", sql.MACHINE_DAILY_FILES_SQL),
    ("readings_profile", sql.READINGS_PROFILE_SQL),
    ("describe_features", sql.DESCRIBE_FEATURES_SQL),
    ("zero_counts", sql.ZERO_COUNTS_SQL),
    ("column_stats", sql.COLUMN_STATS_SQL),
    ("arg_extrema", sql.ARG_EXTREMA_SQL),
    ("top_values_per_feature", sql.TOP_VALUES_PER_FEATURE_SQL),
    ("first_reading_fences", sql.FIRST_READING_FENCES_SQL),
    ("outliers_zscore", sql.OUTLIERS_ZSCORE_SQL),
    ("outliers_iqr", sql.OUTLIERS_IQR_SQL),
    ("outliers_tukey", sql.OUTLIERS_TUKEY_SQL),
    ("treat_outliers", sql.TREAT_OUTLIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query):
    base = os.path.join(data_root, folder)
    assert_matches(getattr(jobs, name)(spark, base), query, base)
