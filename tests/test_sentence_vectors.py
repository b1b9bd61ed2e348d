"""Sentence scores from an exported encoder against the encoder run by hand."""

import os

import numpy as np
import onnxruntime
import pytest

from petrichor.plans import ingest
from tests.conftest import data_root


def test_drift_report_lists_columns_of_both_sides(spark):
    rows = {r.column: r for r in ingest.export_drift_report(spark, os.path.join(data_root(), "sf0.001")).collect()}
    assert len(rows) == 26 and rows["obs_id"].landed_missing is None and rows["obs_id"].history_missing == 0
    assert rows["Sunshine"].landed_dropped and rows["Sunshine"].history_dropped
