"""petrichor: binary-classification data work on Spark.

The library profiles and cleans observation tables, encodes features and text,
makes reproducible splits, trains random forests and linear heads, evaluates
scored rows exactly, and keeps streamed tables current. Every operator is a
function from DataFrame to DataFrame (or Column to Column) so Catalyst plans
the whole job; Python runs inside tasks only where Spark SQL cannot express the
work (subword tokenization, encoder inference, per-partition SGD).
"""

__version__ = "0.1.0"
