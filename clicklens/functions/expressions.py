"""Row-level expressions: parsing, the seeded split rule, missingness, time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clicklens.layout import SPLIT_SEED, TEST_PERCENT

# An optional minus followed by ASCII digits only.
_INT_PATTERN = r"^-?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """Parse text as a 32-bit integer, or NULL.

    Spaces around the text are trimmed; the rest must be an optional minus and
    ASCII digits that fit in 32 bits.  So ``abc``, ``1.5``, ``3000000000``,
    ``NaN``, ``1e3``, full-width digits and empty text all give NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def seeded_bucket(key: Column, seed: int | str = SPLIT_SEED, buckets: int = 100) -> Column:
    """Deterministic bucket of a key: first 8 hex digits of md5('<seed>:<key>') mod ``buckets``.

    The value depends only on the key, never on partitioning or row order, so
    repeats and reruns of one key always fall in the same bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_of(key: Column, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """'test' for about ``test_percent`` % of keys, 'train' for the rest."""
    return F.when(seeded_bucket(key, seed) < test_percent, F.lit("test")).otherwise(F.lit("train"))


def is_missing(c: Column, data_type) -> Column:
    """NULL, or NaN for floating columns."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def event_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def event_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    hour = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hour * F.lit(_MICROS_PER_HOUR))
