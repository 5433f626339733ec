"""The model that learns from the stream, against a direct computation and under other batches, stops and repeats."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.operators.features import fit_preparation
from clicklens.sources.tables import read_current
from clicklens.streaming.learning import learn_batch, learnt_hours, start_learning


@pytest.fixture(scope="module")
def log(spark, tiny):
    return spark.read.parquet(f"{tiny}/click_log.parquet").filter("ingest_time < timestamp'2026-03-03 09:20:00'").cache()


@pytest.fixture(scope="module")
def direct(log):
    """Hour by hour with dense arrays."""
    state = fit_preparation(log.filter("ingest_time < timestamp'2026-03-03'"), exact_medians=True, skip_empty=True)
    hour = (F.unix_micros("ingest_time") / 3_600_000_000).cast("long")
    rows = log.select(hour.alias("hour"), F.col("Label").alias("y"), state.scaled_features().alias("x")).toPandas()
    w, out = np.zeros(state.width + 1), {}
    for h, part in sorted(rows.groupby("hour")):
        x, y = np.column_stack([np.ones(len(part)), np.stack(part.x)]), part.y.to_numpy()
        z = x @ w
        loss = np.logaddexp(0, np.where(y == 1, -z, z)).mean()
        ridge = np.append(0, w[1:])
        w = w - 0.1 * (x.T @ (1 / (1 + np.exp(-z)) - y) / len(y) + 0.002 * ridge)
        out[h] = (len(part), loss, w)
    return out


def check(found, direct):
    found = {int(r.hour_start.timestamp()) // 3600: r for r in found.collect()}
    assert found.keys() == direct.keys()
    for h, (n, loss, w) in direct.items():
        assert found[h].rows == n and found[h].loss == pytest.approx(loss, abs=1e-10)
        assert found[h].weights == pytest.approx(w, abs=1e-10)


CUTS = {"one batch": [], "within hours": ["2026-03-02 05:10:00", "2026-03-02 23:30:00", "2026-03-03 04:30:00", "2026-03-03 04:45:00"]}


@pytest.mark.parametrize("cuts", CUTS.values(), ids=CUTS.keys())
def test_batches_do_not_matter(spark, log, direct, tmp_path, cuts):
    edges = ["2000-01-01", *cuts, "2100-01-01"]
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        part = log.filter(f"ingest_time >= timestamp'{a}' and ingest_time < timestamp'{b}'")
        for _ in range(2):  # as after a stop between the batch's last write and its checkpoint
            learn_batch(part, i, str(tmp_path))
    check(learnt_hours(spark, str(tmp_path)), direct)


def test_restarted_stream(spark, log, direct, tmp_path):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for name, rows in (("a", "ingest_time < timestamp'2026-03-03 02:30:00'"), ("b", "ingest_time >= timestamp'2026-03-03 02:30:00'")):
        log.filter(rows).write.parquet(f"{landing}/part={name}")
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(landing)
        start_learning(stream, out, f"{tmp_path}/checkpoint").awaitTermination()
    check(learnt_hours(spark, out), direct)
    model = read_current(spark, f"{out}/model").orderBy("position").collect()
    assert model[0].feature == "bias" and model[1].feature == "I0"
    assert [r.weight for r in model] == pytest.approx(direct[max(direct)][2], abs=1e-10)


def test_first_day_alone_and_rows_out_of_order(spark, log, tmp_path):
    out = str(tmp_path)
    assert learnt_hours(spark, out).count() == 0
    learn_batch(log.filter("ingest_time < timestamp'2026-03-02 07:00:00'"), 0, out)
    hours = learnt_hours(spark, out).orderBy("hour_start").collect()
    assert hours[0].loss == pytest.approx(np.log(2)) and sum(r.rows for r in hours) == log.filter("ingest_time < timestamp'2026-03-02 07:00:00'").count()
    learn_batch(log.filter("ingest_time >= timestamp'2026-03-02 07:00:00'"), 1, out)
    with pytest.raises(ValueError, match="landing order"):
        learn_batch(log.filter("ingest_time < timestamp'2026-03-03'"), 2, out)
