"""End-to-end jobs: profiling, feature preparation, training, evaluation, scoring."""
