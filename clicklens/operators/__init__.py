"""DataFrame operators: split, profiling, value counts, features, logistic terms, metrics."""
