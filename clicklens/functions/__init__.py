"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from clicklens.functions.expressions import (
    event_day,
    event_hour,
    is_missing,
    seeded_bucket,
    split_of,
    strict_int,
)

__all__ = [
    "event_day",
    "event_hour",
    "is_missing",
    "seeded_bucket",
    "split_of",
    "strict_int",
]
