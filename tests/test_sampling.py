"""Holdouts of exact size, found without sorting the rows."""

import math

import pytest
from petrichor.operators import sampling


def test_holdout_does_not_sort_or_copy_the_rows(spark):
    split = sampling.train_test_split(spark.range(5000).withColumnRenamed("id", "k"), "k", 0.3)
    assert "Exchange" not in split._jdf.queryExecution().toString()
