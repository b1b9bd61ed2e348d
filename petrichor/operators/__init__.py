"""DataFrame operators: profiling, cleaning, features, ordering, metrics, models, text."""
