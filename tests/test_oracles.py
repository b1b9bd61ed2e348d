"""Each job with cross-check SQL returns the same rows as that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from petrichor.plans import  weather_profile
from tests.compare import assert_same

TABLES = ["weather_obs", "landed_lines", "labelled_sentences", "wordpiece_vocab", "text_vectors", "head_weights",
          "scored_rows", "epoch_log", "experiment_configs"]


def test_sparse_column_choice_on_sample(spark, sf001):
    df = weather_profile.drop_sparse_columns(spark, sf001)
    assert_same(df, weather_profile.KEPT_COLUMNS_SQL, sf001, TABLES)
