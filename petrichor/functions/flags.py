"""Two-class text flags such as the Yes/No rain columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yes_no_flag(c: Column, positive: str = "yes", negative: str = "no") -> Column:
    """1 for the positive class, 0 for the negative one, null otherwise.

    Case and surrounding spaces do not matter, so ``' Yes'`` and ``yes`` read
    as 1; null and unreadable text such as ``'NA'`` stay null.
    """
    t = F.lower(F.trim(c))
    return (
        F.when(t == F.lit(positive), F.lit(1))
        .when(t == F.lit(negative), F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def text_or_missing(c: Column, missing: str = "nan") -> Column:
    """The value as text, with null written as ``missing``."""
    return F.coalesce(c.cast("string"), F.lit(missing))
