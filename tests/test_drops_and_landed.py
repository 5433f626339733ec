"""Raw text drops, delivery checks and landed versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicklens.layout import Layout
from clicklens.operators import monitoring
from clicklens.plans import landing
from clicklens.sources import drops, landed

LAYOUT = Layout(label="Label", numeric=("I0",), categorical=("C0",))
T1, T2 = dt.datetime(2026, 3, 3, 1), dt.datetime(2026, 3, 3, 5)


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up delivered lines: a header, a CR ending, an empty line, wrong field
    # counts, bad labels, and a second, shorter copy of file b.
    rows = [
        ("a", T1, 1, "Label\tI0\tC0"),
        ("a", T1, 2, "1\t 7\tx\r"),
        ("a", T1, 3, ""),
        ("a", T1, 4, "2\t1\ty"),
        ("a", T1, 5, "0\t1"),
        ("a", T1, 6, " 0\tabc\t"),
        ("a", T1, 7, "1.0\t3\tz"),
        ("b", T1, 1, "1\t1\told"),
        ("b", T1, 2, "0\t2\told"),
        ("b", T2, 1, "0\t9\tnew"),
    ]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no long, line string")


def test_ingest_and_quarantine(lines):
    rows = {(r.file_name, r.line_no): r for r in drops.ingest_lines(lines, LAYOUT).collect()}
    assert set(rows) == {("a", 2), ("a", 6), ("b", 1)}
    assert (rows[("a", 2)].Label, rows[("a", 2)].I0, rows[("a", 2)].C0) == (1, 7, "x")
    assert (rows[("a", 6)].Label, rows[("a", 6)].I0, rows[("a", 6)].C0) == (0, None, None)
    assert rows[("b", 1)].C0 == "new"
    bad = {(r.file_name, r.line_no): r.reason for r in drops.quarantine_lines(lines, LAYOUT).collect()}
    assert bad == {("a", 4): "label", ("a", 5): "field_count", ("a", 7): "label"}


def test_scan_keeps_every_copy(lines):
    scanned = drops.scan_positional(lines, 3).collect()
    assert len(scanned) == 10
    cr = [r for r in scanned if r.file_name == "a" and r.line_no == 2][0]
    assert (cr.f0, cr.f1, cr.f2) == ("1", " 7", "x")


def test_merge_is_idempotent(lines):
    once = drops.merge_redeliveries(lines)
    twice = drops.merge_redeliveries(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.line for r in once.collect() if r.file_name == "b"} == {"0\t9\tnew"}


def test_validate_deliveries(spark, lines):
    manifest = spark.createDataFrame(
        [("a", T1, 7), ("b", T2, 2), ("c", T1, 5)], "file_name string, delivered_at timestamp, expected_lines int"
    )
    extra = lines.union(spark.createDataFrame([("d", T1, 1, "0\t1\tq")], lines.schema))
    got = {r.file_name: (r.copies, r.actual_lines, r.expected_lines, r.status) for r in drops.validate_deliveries(extra, manifest).collect()}
    assert got == {
        "a": (1, 7, 7, "ok"),
        "b": (2, 1, 2, "short"),
        "c": (0, None, 5, "missing"),
        "d": (1, 1, None, "unannounced"),
    }


@pytest.fixture(scope="module")
def landings(spark):
    # Made-up landings: an exact repeat, a late click that lands again, a plain row.
    ev = dt.datetime(2026, 3, 2, 10, 30)
    rows = [
        (1, ev, dt.datetime(2026, 3, 2, 10, 40), 0),
        (1, ev, dt.datetime(2026, 3, 2, 10, 40), 0),
        (1, ev, dt.datetime(2026, 3, 3, 18, 0), 1),
        (2, ev, dt.datetime(2026, 3, 2, 12, 0), 0),
    ]
    return spark.createDataFrame(rows, "impression_id long, event_time timestamp, ingest_time timestamp, Label int")


def test_latest_and_first_versions(landings):
    latest = {r.impression_id: r.Label for r in landed.latest_versions(landings).collect()}
    first = {r.impression_id: r.Label for r in landed.first_arrivals(landings).collect()}
    assert latest == {1: 1, 2: 0} and first == {1: 0, 2: 0}
    again = landed.merge_latest(landed.latest_versions(landings), landings)
    assert sorted(again.collect()) == sorted(landed.latest_versions(landings).collect())


def test_repeat_and_late_reports(landings):
    rep = monitoring.repeat_rows_report(landings).collect()[0]
    assert (rep.rows, rep.impressions, rep.exact_repeats, rep.versioned, rep.flipped) == (4, 2, 1, 1, 1)
    late = monitoring.late_rows_by_day(landings).collect()[0]
    assert (late.rows, late.late_1h, late.late_1d, late.max_delay_s) == (4, 2, 1, 113400)
    hours = monitoring.hourly_ctr(landings).collect()
    assert [(h.hour_start, h.impressions, h.clicks) for h in hours] == [(dt.datetime(2026, 3, 2, 10), 4, 1)]


def test_split_rule_is_per_id(spark):
    from clicklens.operators.split import split_assignment, with_split

    ids = spark.range(0, 2000).select(F.col("id").alias("impression_id"))
    doubled = ids.union(ids)
    one = split_assignment(doubled)
    assert one.count() == 2000
    share = one.filter(F.col("split") == "test").count() / 2000
    assert 0.17 < share < 0.23
    a = {r.impression_id: r.split for r in with_split(ids.repartition(7)).collect()}
    b = {r.impression_id: r.split for r in with_split(ids.coalesce(1)).collect()}
    assert a == b


def test_read_text_files(spark, tmp_path):
    # Made-up delivered files: one with a CR line ending and a header, one empty line.
    landing = tmp_path / "landing" / "2026-03-02"
    landing.mkdir(parents=True)
    (landing / "shard-1.tsv").write_bytes(b"Label\tI0\tC0\r\n1\t7\tx\r\n\n0\tabc\ty\n")
    (landing / "shard-2.tsv").write_bytes(b"1\t2\tz")
    rows = drops.read_text_files(spark, str(tmp_path / "landing")).orderBy("file_name", "line_no").collect()
    got = [(r.file_name, r.line_no, r.line) for r in rows]
    assert got == [
        ("2026-03-02/shard-1.tsv", 1, "Label\tI0\tC0\r"),
        ("2026-03-02/shard-1.tsv", 2, "1\t7\tx\r"),
        ("2026-03-02/shard-1.tsv", 3, ""),
        ("2026-03-02/shard-1.tsv", 4, "0\tabc\ty"),
        ("2026-03-02/shard-2.tsv", 1, "1\t2\tz"),
    ]
    typed = drops.ingest_lines(drops.read_text_files(spark, str(tmp_path / "landing")), LAYOUT).collect()
    assert sorted((r.Label, r.I0, r.C0) for r in typed) == [(0, None, "y"), (1, 2, "z"), (1, 7, "x")]


def test_files_by_name_and_path(spark, tmp_path):
    # Made-up files whose names hold signs that addresses escape.
    names = ["a b/x+1%20é#.tsv", "a b/plain.tsv"]
    for k, name in enumerate(names):
        file = tmp_path / "my drops" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"1\t{k}\tx\nbad\n")
    found = drops.read_text_files(spark, str(tmp_path / "my drops")).collect()
    assert sorted((r.file_name, r.line_no) for r in found) == sorted((n, i) for n in names for i in (1, 2))
    one = str(tmp_path / "my drops" / names[1])
    assert [(r.file_name, r.line) for r in drops.read_text_files(spark, one).orderBy("line_no").collect()] == [("plain.tsv", "1\t1\tx"), ("plain.tsv", "bad")]
    for _ in range(2):  # loading again changes nothing
        rows = landing.load_text_files(spark, str(tmp_path / "my drops"), LAYOUT, str(tmp_path / "out")).collect()
        assert sorted((r.file_name, r.line_no, r.Label, r.I0, r.C0) for r in rows) == sorted((n, 1, 1, k, "x") for k, n in enumerate(names))
        assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/quarantine")).collect())) == sorted((n, 2, "field_count", "bad") for n in names)


def test_text_in_splits_gives_the_same_rows(spark, tmp_path):
    # Made-up lines of changing length, some empty, over files of many and of no bytes.
    texts = {f"{k}.tsv": "\n".join("é" * (i * k % 37) + f"\t{i}" if i % 5 else "" for i in range(400 * k)) for k in range(3)}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
        rows = drops.read_text_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = [(name, i, line) for name, text in texts.items() if text for i, line in enumerate(text.split("\n"), 1)]
    assert sorted((r.file_name, r.line_no, r.line) for r in rows) == sorted(want)


def test_layout_keeps_the_order_of_the_text(spark):
    rows = [(0, "C0", "categorical"), (1, "Label", "label"), (2, "I0", "numeric")]
    layout = type(LAYOUT).from_schema_table(spark.createDataFrame(rows, "position int, column_name string, role string"))
    # Made-up lines: a header, a good line and one with a wrong label.
    lines = spark.createDataFrame([("f", 1, i, t) for i, t in enumerate(["C0\tLabel\tI0", "x\t1\t7", "1\tx\t7"])], "file_name string, delivered_at int, line_no int, line string")
    assert [(r.C0, r.Label, r.I0) for r in drops.ingest_lines(lines, layout).collect()] == [("x", 1, 7)]
    assert [r.reason for r in drops.quarantine_lines(lines, layout).collect()] == ["label"]
    assert [(r.Label, r.I0) for r in drops.cast_numeric(lines, layout).orderBy("line_no").collect()] == [(None, None), (1, 7), (None, 7)]


def test_partitioned_merges_are_idempotent(spark, sf001, tmp_path):
    table = str(tmp_path / "current")
    first = sorted(landing.upsert_click_log(spark, sf001, table).collect())
    again = sorted(landing.upsert_click_log(spark, sf001, table).collect())
    assert first == again and len(first) == spark.read.parquet(f"{sf001}/click_log.parquet").select("impression_id").distinct().count()
    lines = str(tmp_path / "lines")
    once = sorted(landing.merge_redeliveries(spark, sf001, lines).collect())
    twice = sorted(landing.merge_redeliveries(spark, sf001, lines).collect())
    assert once == twice


def test_partition_merge_touches_only_its_partitions(spark, tmp_path):
    from clicklens.sources.tables import merge_partitions

    table = str(tmp_path / "t")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], "k int, v string, p int")
    latest = lambda frame: frame.groupBy("k", "p").agg(F.max("v").alias("v")).select("k", "v", "p")
    merge_partitions(table, base, "p", latest)
    update = spark.createDataFrame([(1, "z", 1)], "k int, v string, p int")
    out = sorted(tuple(r) for r in merge_partitions(table, update, "p", latest).select("k", "v", "p").collect())
    assert out == [(1, "z", 1), (2, "b", 1), (3, "c", 2)]


def test_stream_merge_later_copy_replaces_earlier(spark, lines, tmp_path):
    from clicklens.streaming import ingest

    parsed = str(tmp_path / "parsed")
    first = lines.filter(F.col("delivered_at") == T1)
    second = lines.filter(F.col("delivered_at") == T2)
    ingest.merge_line_batch(first, parsed, LAYOUT)
    ingest.merge_line_batch(second, parsed, LAYOUT)
    ingest.merge_line_batch(second, parsed, LAYOUT)
    rows = {(r.file_name, r.line_no): r.C0 for r in ingest.ingested_rows(spark, parsed, LAYOUT).collect()}
    assert rows == {("a", 2): "x", ("a", 6): None, ("b", 1): "new"}
    bad = {(r.file_name, r.line_no) for r in ingest.quarantined_lines(spark, parsed).collect()}
    assert bad == {("a", 4), ("a", 5), ("a", 7)}
