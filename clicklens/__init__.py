"""clicklens: profile, prepare, train and evaluate labelled click logs on Spark.

The library works on wide labelled tables such as ad-click logs: one 0/1 label,
integer counters and high-cardinality category fields.  Every step is a Spark
DataFrame job, so the same code runs on a laptop and on a large cluster:

* ``sources``   read landed tables and raw tab-separated drops, resolve
                redeliveries and keep the latest version of each impression;
* ``functions`` column expressions shared by all jobs (strict integer parsing,
                the seeded split rule, numerically stable logistic terms);
* ``operators`` profiling aggregates, fitted feature preparation, logistic
                scoring, gradient steps and metrics;
* ``plans``     the end-to-end jobs: profiling, feature preparation, training
                with history, evaluation, configuration grids and scoring;
* ``streaming`` Structured Streaming versions of ingestion, de-duplication,
                running counts and scoring.
"""

from clicklens.layout import LOG_LAYOUT, Layout

__all__ = ["LOG_LAYOUT", "Layout"]
