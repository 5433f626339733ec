"""Raw tab-separated drops: one stored row per text line of a delivered file.

A drop table has ``file_name, delivered_at, line_no, line``.  A file may be
delivered more than once (a cut-short copy, or the same content again); the
copy with the greatest ``delivered_at`` is the one that counts.

Lines are split with built-in string functions (no quoting, every tab
separates), so parsing runs as generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.expressions import strict_int
from clicklens.layout import LOG_LAYOUT, Layout
from clicklens.sources.tables import file_system, stored

DROP_KEYS = ("file_name", "delivered_at", "line_no")


def _names_below(spark: SparkSession, path: str) -> Column:
    """Path of the file being read below the folder ``path``, or its own name if ``path`` is that file."""
    fs, place = file_system(spark, path)
    if fs.getFileStatus(place).isFile():
        place = place.getParent()
    root = fs.makeQualified(place).toUri().getPath().rstrip("/")
    address = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(address, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit(len(root) + 2), F.length(address))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files as drop rows ``(file_name, delivered_at, line_no, line)``.

    ``path`` is a folder or one file.  Large files are read in splits by many
    tasks.  A line's number is its place in its split plus the lines of the
    file's earlier splits; those counts are one row per split.  The delivery
    time is the file's modification time, and ``file_name`` is the path below
    the folder.  Lines end at line feeds only; a final one does not start an
    extra line, and an empty file has no lines.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, lineSep="\n")
        .select(
            _names_below(spark, path).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    # The ids of a split's lines follow each other, as one task reads a split from start to end.
    splits = lines.groupBy("file_name", "split_start").agg(F.min("row_id").alias("first_id"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    line_no = F.col("before") + F.col("row_id") - F.col("first_id") + 1
    return lines.join(splits, ["file_name", "split_start"]).select("file_name", "delivered_at", line_no.alias("line_no"), "line")


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def line_pieces(line: Column) -> Column:
    """Pieces of a line split on every tab, trailing empty pieces kept."""
    return F.split(clean_line(line), "\t", -1)


def piece(parts: Column, k: int) -> Column:
    """The k-th (0-based) piece as written; NULL if empty or absent."""
    return F.nullif(F.try_element_at(parts, F.lit(k + 1)), F.lit(""))


def scan_positional(lines: DataFrame, n_fields: int = 40, names: list[str] | None = None) -> DataFrame:
    """Every stored line as ``n_fields`` positional string fields (``f0..`` or ``names``)."""
    names = names or [f"f{k}" for k in range(n_fields)]
    parts = line_pieces(F.col("line"))
    return lines.select(*DROP_KEYS, *[piece(parts, k).alias(n) for k, n in enumerate(names)])


def cast_numeric(lines: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Label and integer fields of every stored line as INT (NULL when not a 32-bit integer)."""
    parts = line_pieces(F.col("line"))
    return lines.select(
        *DROP_KEYS, *[strict_int(F.try_element_at(parts, F.lit(layout.text_fields.index(n) + 1))).alias(n) for n in (layout.label, *layout.numeric)]
    )


def latest_copies(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest copy only (greatest ``delivered_at``).

    The per-file latest time is a small aggregate (one row per file, partial
    aggregation first).  Joining it back lets adaptive execution broadcast it
    when its measured size is small and fall back to a skew-aware shuffle join
    otherwise.
    """
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, ["file_name", "delivered_at"], "left_semi")


def merge_redeliveries(lines: DataFrame) -> DataFrame:
    """One row per line of each file's latest copy, keyed by (file_name, line_no).

    A copy never holds the same line number twice, so no de-duplication
    shuffle is needed; running the merge again on its output changes nothing.
    """
    return latest_copies(lines).select(
        "file_name", "delivered_at", "line_no", "line"
    )


SKIPPED = "skipped"


def parse_lines(lines: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Parse every stored line: ``reason`` is NULL when valid, else why not.

    'skipped' marks empty lines and header lines (the first field holds its own
    name); 'field_count' a line with other than ``len(layout.text_fields)``
    fields; 'label' a label that, trimmed, is not exactly '0' or '1'.  Typed fields follow the line's pieces.
    """
    n = len(layout.text_fields)
    parts = line_pieces(F.col("line"))
    first = F.try_element_at(parts, F.lit(1))
    label = F.try_element_at(parts, F.lit(layout.text_fields.index(layout.label) + 1))
    reason = (
        F.when(clean_line(F.col("line")) == F.lit(""), F.lit(SKIPPED))
        .when(first == F.lit(layout.text_fields[0]), F.lit(SKIPPED))
        .when(F.size(parts) != n, F.lit("field_count"))
        .when(~F.trim(label).isin("0", "1"), F.lit("label"))
    )
    typed = []
    for k, name in enumerate(layout.text_fields):
        raw = F.try_element_at(parts, F.lit(k + 1))
        if name == layout.label or name in layout.numeric:
            typed.append(strict_int(raw).alias(name))
        else:
            typed.append(F.nullif(raw, F.lit("")).alias(name))
    return lines.select("file_name", "delivered_at", "line_no", "line", reason.alias("reason"), *typed)


def classify_lines(lines: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Parsed lines of each file's latest copy, without empty and header lines."""
    parsed = parse_lines(latest_copies(lines), layout)
    return parsed.filter(F.col("reason").isNull() | (F.col("reason") != F.lit(SKIPPED)))


def ingest_lines(lines: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Typed labelled rows from the valid lines of each file's latest copy."""
    return (
        classify_lines(lines, layout)
        .filter(F.col("reason").isNull())
        .select("file_name", "line_no", *layout.text_fields)
    )


def quarantine_lines(lines: DataFrame, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Invalid lines of each file's latest copy with the reason, line as stored."""
    return (
        classify_lines(lines, layout)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "line")
    )


def write_ingested(lines: DataFrame, layout: Layout, out: str) -> DataFrame:
    """Write the typed rows below ``out/rows`` and the invalid lines below ``out/quarantine``; returns the rows read back.

    Lines are parsed once, and both tables are taken from the result.  Both are
    overwritten as a whole, so loading again changes nothing.
    """
    parsed = classify_lines(lines, layout).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    parsed = stored(parsed, "parsed-lines")
    rows = parsed.filter("reason is null").select("file_name", "line_no", *layout.text_fields)
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    parsed.filter("reason is not null").select("file_name", "line_no", "reason", "line").write.mode("overwrite").parquet(f"{out}/quarantine")
    return lines.sparkSession.read.schema(rows.schema).parquet(f"{out}/rows")


def validate_deliveries(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare every delivered file with the sender's manifest.

    status: 'missing' (announced, never delivered), 'unannounced' (no manifest
    entry for the latest copy), 'ok', 'short' or 'long'.
    """
    per_copy = lines.groupBy("file_name", "delivered_at").agg(F.count(F.lit(1)).alias("lines"))
    delivered = per_copy.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("delivered_at").alias("latest_delivered_at"),
        F.max_by("lines", "delivered_at").alias("actual_lines"),
    )
    entries = manifest.select("file_name", "delivered_at", "expected_lines").dropDuplicates(
        ["file_name", "delivered_at"]
    )
    announced_latest = entries.groupBy("file_name").agg(
        F.max_by("expected_lines", "delivered_at").alias("last_expected")
    )
    for_copy = entries.select(
        "file_name",
        F.col("delivered_at").alias("latest_delivered_at"),
        F.col("expected_lines").alias("copy_expected"),
    )
    files = delivered.join(announced_latest, "file_name", "full_outer")
    out = files.join(for_copy, ["file_name", "latest_delivered_at"], "left")
    copies = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    expected = F.when(copies == 0, F.col("last_expected")).otherwise(F.col("copy_expected")).cast("int")
    actual = F.col("actual_lines").cast("bigint")
    status = (
        F.when(copies == 0, F.lit("missing"))
        .when(expected.isNull(), F.lit("unannounced"))
        .when(actual == expected, F.lit("ok"))
        .when(actual < expected, F.lit("short"))
        .otherwise(F.lit("long"))
    )
    return out.select(
        "file_name",
        copies.alias("copies"),
        "latest_delivered_at",
        actual.alias("actual_lines"),
        expected.alias("expected_lines"),
        status.alias("status"),
    )
