"""Token-list column functions: word tokens, special tokens, padding, truncation, masks.

All of them are Spark SQL string, regex and array functions, so they run in
whole-stage code inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters and digits, or one character that is neither nor white space.
WORD_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{IsWhite_Space}]"

CLS, SEP, PAD, UNK = "[CLS]", "[SEP]", "[PAD]", "[UNK]"


def word_tokens(text: Column) -> Column:
    """Lower-cased word and symbol tokens in text order; accents are kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def wrap(tokens: Column, start, end) -> Column:
    """``start`` + tokens + ``end`` (strings or ids)."""
    return F.concat(F.array(F.lit(start)), tokens, F.array(F.lit(end)))


def pad_to(tokens: Column, maxlen, pad) -> Column:
    """Right-pad with ``pad`` up to ``maxlen``; longer lists are unchanged."""
    n = F.greatest(F.lit(0), _col(maxlen) - F.size(tokens))
    return F.concat(tokens, F.array_repeat(F.lit(pad), n))


def truncate_to(tokens: Column, maxlen, end) -> Column:
    """Lists of ``maxlen`` or more become their first ``maxlen - 1`` items then ``end``."""
    m = _col(maxlen)
    return F.when(F.size(tokens) >= m, F.concat(F.slice(tokens, 1, m - 1), F.array(F.lit(end)))).otherwise(tokens)


def fixed_length(pieces: Column, maxlen, start, end, pad) -> Column:
    """``start``, pieces, ``end`` cut or padded to exactly ``maxlen`` (cut lists end in ``end``)."""
    m = _col(maxlen)
    kept = F.slice(pieces, 1, F.greatest(m - 2, F.lit(0)))
    return pad_to(wrap(kept, start, end), m, pad)


def length_mask(n_pieces: Column, maxlen) -> Column:
    """1 for the ``min(n + 2, maxlen)`` real positions, 0 for padding; built from length alone."""
    m = _col(maxlen)
    real = F.least(n_pieces + 2, m)
    return F.concat(F.array_repeat(F.lit(1), real), F.array_repeat(F.lit(0), m - real))


def _col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)
