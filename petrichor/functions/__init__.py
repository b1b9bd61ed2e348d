"""Column-level helpers: missing values, flags, hashing, logits and text."""
