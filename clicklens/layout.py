"""Column roles of a labelled click log.

Nothing in the library is tied to a fixed number of columns: every job takes a
``Layout`` naming the label, the integer (numeric) fields, the category fields
and, for landed tables, the impression key and the landing-time column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Seed of the published train/test split rule.
SPLIT_SEED = 2615
# Percentage of impressions that go to the test split.
TEST_PERCENT = 20
# Word that replaces category values outside a column's keep-set.
RARE = "rare"


@dataclass(frozen=True)
class Layout:
    """Names of the label, numeric and categorical columns of a labelled table."""

    label: str = "Label"
    numeric: tuple[str, ...] = field(default_factory=lambda: tuple(f"I{i}" for i in range(13)))
    categorical: tuple[str, ...] = field(default_factory=lambda: tuple(f"C{i}" for i in range(26)))
    key: str = "impression_id"
    version: str = "ingest_time"
    event_time: str = "event_time"
    text_order: tuple[str, ...] | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """Numeric then categorical feature columns."""
        return self.numeric + self.categorical

    @property
    def text_fields(self) -> tuple[str, ...]:
        """Fields of one text line by position: ``text_order``, or label, numerics, categories."""
        return self.text_order or (self.label,) + self.numeric + self.categorical

    @classmethod
    def from_schema_table(cls, schema_df: DataFrame, **kwargs) -> "Layout":
        """Build a layout from a ``(position, column_name, role, data_type)`` table.

        The table has one row per field of the text format, so it is tiny and
        bounded; collecting it is safe.
        """
        rows = sorted(schema_df.select("position", "column_name", "role").collect())
        roles = ("label", "numeric", "categorical")
        label = [r.column_name for r in rows if r.role == "label"]
        if len(label) != 1:
            raise ValueError(f"layout table must name exactly one label column, got {label}")
        numeric = tuple(r.column_name for r in rows if r.role == "numeric")
        categorical = tuple(r.column_name for r in rows if r.role == "categorical")
        order = tuple(r.column_name for r in rows if r.role in roles)
        return cls(label=label[0], numeric=numeric, categorical=categorical, text_order=order, **kwargs)


LOG_LAYOUT = Layout()
