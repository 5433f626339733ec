"""Full-batch gradient descent for logistic regression on prepared features.

The model works on the standardized encoding of ``PreparedState`` with a bias
in front: ``z = w0 + sum_k w_k * x_k``.  Training keeps one cached table per
run in a compact form: the filled integers, and one small code per group of
category fields that names the combination of their vocabulary entries.  A
standardized indicator takes only two values, so a step adds up the weights of
every possible combination once, and a row then costs one lookup per group
instead of one product per indicator.  The gradient of the indicators follows
in the same way from the residual sums per combination.  That is the same
arithmetic as the dense array with a fraction of the bytes and of the work.

Each step is one Spark job over the cached blocks: every task views its blocks
as NumPy arrays and returns one array of partial sums (gradient, train and test
loss, confusion counts); the driver adds up one array per task and updates the
weights.  One pass at ``w_t`` yields the losses recorded for step ``t`` and the
gradient for step ``t + 1``, so ``n`` steps cost ``n + 1`` jobs.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.features import PreparedState
from clicklens.operators.logistic import check_penalty, checked_label
from clicklens.operators.partials import total

BLOCK = "rows int, train int, label binary, widths binary, numeric binary, codes binary"


@dataclass
class TrainConfig:
    """Settings of one training run."""

    steps: int = 20
    learning_rate: float = 0.1
    penalty: str | None = None
    reg_param: float = 0.1
    init: str = "zeros"
    seed: int | None = None
    threshold: float = 0.5

    def validate(self) -> None:
        check_penalty(self.penalty)
        if self.steps < 0:
            raise ValueError(f"steps must be >= 0, got {self.steps}")
        if not self.learning_rate > 0:
            raise ValueError(f"learning_rate must be > 0, got {self.learning_rate}")
        if self.init not in ("zeros", "normal"):
            raise ValueError(f"init must be 'zeros' or 'normal', got {self.init!r}")


@dataclass
class TrainResult:
    """Final weights (bias first), history rows and final test confusion counts."""

    weights: np.ndarray
    history: list[tuple] = field(default_factory=list)
    confusion: dict = field(default_factory=dict)
    train_rows: int = 0
    test_rows: int = 0


# Combinations of category entries that share a table: small enough to stay in a core's cache.
COMBINATIONS = 4096


def code_groups(state: PreparedState) -> list[list[int]]:
    """Number of entries, plus one for "no entry", of each category field, grouped under ``COMBINATIONS``."""
    groups: list[list[int]] = []
    for c in state.categorical:
        size = len(state.column_entries(c)) + 1
        if groups and math.prod(groups[-1]) * size <= COMBINATIONS:
            groups[-1].append(size)
        else:
            groups.append([size])
    return groups


def _code_type(state: PreparedState) -> str:
    return "uint16" if all(math.prod(g) <= 1 << 16 for g in code_groups(state)) else "int32"


def training_table(df: DataFrame, state: PreparedState, is_train: Column, label: Column, part: Column | None = None) -> DataFrame:
    """The compact block encoding used by the training passes.

    Rows are packed once, in Arrow batches, into blocks: one output row per
    input batch, holding the number of rows and of train rows, which come
    first, and as binaries the labels, the filled integers field by field, and
    the codes of ``code_groups`` group by group.  Every training pass moves the
    blocks from the cache to Python, which costs more than the arithmetic, so
    an integer field is stored as its distance from the field's mean, in as few
    bytes (``widths``) as the block's values need.  A label
    other than 0 or 1 is an error.  With ``part``, a whole number per row, a
    block holds rows of one part only and names it in a column ``part``.
    """
    state.require_medians()
    flat = df.select(
        is_train.alias("is_train"),
        checked_label(label).cast("tinyint").alias("label"),
        *[state.filled_numeric(c).alias(f"n{k}") for k, c in enumerate(state.numeric)],
        *[state.filled_category(c).cast("string").alias(f"c{k}") for k, c in enumerate(state.categorical)],
        *([] if part is None else [part.cast("long").alias("part")]),
    )
    by_part, n_num = part is not None, len(state.numeric)
    groups, code_type = code_groups(state), _code_type(state)
    entries = [[v[3] for v in state.column_entries(c)] for c in state.categorical]
    others = [e.index(state.rare) if state.rare in e else len(e) for e in entries]
    centres = np.rint(np.asarray(state.means[:n_num], dtype=float)).astype(np.int64)[:, None]

    def pack(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            train = rb.column(0).to_numpy(zero_copy_only=False).astype(bool)
            label = rb.column(1).to_numpy(zero_copy_only=False).astype(np.int8)
            numeric = np.array([rb.column(2 + k).to_numpy() for k in range(n_num)], np.int64).reshape(n_num, n) - centres
            codes, k = np.zeros((len(groups), n), code_type), 0
            for code, sizes in zip(codes, groups):
                for size in sizes:
                    values = rb.column(2 + n_num + k)
                    found = pc.index_in(values, value_set=pa.array(entries[k], values.type)).fill_null(others[k])
                    code *= size
                    code += found.to_numpy().astype(code_type)
                    k += 1
            parts = rb.column("part").to_numpy() if by_part else np.zeros(n, np.int64)
            for value in np.unique(parts):
                own = parts == value
                own = np.concatenate([np.flatnonzero(own & train), np.flatnonzero(own & ~train)])
                block = {"rows": pa.array([len(own)], pa.int32()), "train": pa.array([int(train[own].sum())], pa.int32())}
                fields = [x[own] for x in numeric]
                widths = [next(b for b in (1, 2, 4, 8) if -(1 << 8 * b - 1) <= x.min() and x.max() < 1 << 8 * b - 1) for x in fields]
                fields = [x.astype(f"i{b}").tobytes() for x, b in zip(fields, widths)]
                padded = b"".join(x + bytes(-len(x) % 8) for x in fields)  # each field starts aligned
                values = {"label": label[own].tobytes(), "widths": bytes(widths), "numeric": padded, "codes": codes[:, own].tobytes()}
                block |= {name: pa.array([x], pa.binary()) for name, x in values.items()}
                yield pa.RecordBatch.from_pydict(block | ({"part": pa.array([value])} if by_part else {}))

    return flat.mapInArrow(pack, BLOCK + (", part long" if by_part else ""))


def block_reader(state: PreparedState):
    """A function that gives, for each block, the train rows' number, labels, centred integers and codes."""
    n_num, n_groups, code_type = len(state.numeric), len(code_groups(state)), _code_type(state)
    means = np.asarray(state.means[:n_num], dtype=float)
    rest = means - np.rint(means)

    def read(blocks):
        for n, n_train, label, widths, numeric, codes, *_ in blocks:
            x, at = np.empty((n_num, n)), 0
            for own, width, r in zip(x, widths, rest):
                np.subtract(np.frombuffer(numeric, f"i{width}", n, at), r, out=own)
                at += n * width + -(n * width) % 8
            codes = np.frombuffer(codes, code_type).reshape(n_groups, n)
            yield n_train, np.frombuffer(label, np.int8), x, codes.astype(np.intp)

    return read


def inverse_deviations(state: PreparedState) -> np.ndarray:
    """One over each feature's deviation; 0 where that is 0, as such a feature is always 0."""
    stds = np.asarray(state.stds, dtype=float)
    return np.where(stds > 0, 1.0 / np.where(stds > 0, stds, 1.0), 0.0)


def initial_weights(width: int, init: str = "zeros", seed: int | None = None) -> np.ndarray:
    """Zeros, or standard normal draws from a seeded generator (bias first)."""
    if init == "zeros":
        return np.zeros(width + 1)
    rng = np.random.default_rng(seed)
    return rng.standard_normal(width + 1)


SUMS = ("train_loss", "test_loss", "train_n", "test_n", "tp", "fn", "fp", "tn")


def _pass_function(state: PreparedState, weights: list[np.ndarray], thresholds: Sequence[float]):
    """Build the per-task function of one pass: for each model the gradient, then ``SUMS``; it only closes over NumPy arrays."""
    read, groups = block_reader(state), code_groups(state)
    n_num, scale = len(state.numeric), inverse_deviations(state)
    inv = scale[n_num:]
    low = -np.asarray(state.means, dtype=float)[n_num:] * inv    # scaled value of an inactive indicator

    def run(blocks):
        models = []
        for w, threshold in zip(weights, thresholds):
            tables, at = [], 1 + n_num
            for sizes in groups:
                table = np.zeros(1)
                for size in sizes:
                    own = np.append(w[at : at + size - 1] * inv[at - 1 - n_num : at + size - 2 - n_num], 0.0)
                    table, at = np.add.outer(table, own).ravel(), at + size - 1
                tables.append(table)
            base = w[0] + w[1 + n_num :] @ low
            models.append((base, w[1 : 1 + n_num] * scale[:n_num], tables, [np.zeros(len(t)) for t in tables], np.zeros(1 + n_num), np.zeros(8), threshold))
        for t, label, x, codes in read(blocks):
            side = 1.0 - 2.0 * label  # the sign of a score that is wrong
            clicked = label[t:] == 1
            clicks = int(clicked.sum())
            for base, w_num, tables, active, grad, sums, threshold in models:
                z = w_num @ x
                z += base
                for table, code in zip(tables, codes):
                    z += table[code]
                z *= side
                odds = np.exp(np.minimum(z, 700.0))
                loss = np.log1p(odds)
                loss += np.maximum(z - 700.0, 0.0)  # where the odds would overflow
                wrong = odds / (1.0 + odds)  # probability of the other label
                r = wrong[:t] * side[:t]
                grad[0] += r.sum()
                grad[1:] += x[:, :t] @ r
                for total, code in zip(active, codes):
                    total += np.bincount(code[:t], r, len(total))
                hits = int((1.0 - wrong[t:][clicked] >= threshold).sum())
                false = int((wrong[t:][~clicked] >= threshold).sum())
                sums += loss[:t].sum(), loss[t:].sum(), t, len(clicked), hits, clicks - hits, false, len(clicked) - clicks - false
        rows = []
        for _, _, _, active, grad, sums, _ in models:
            entries = [np.zeros(0)]
            for total, sizes in zip(active, groups):
                total = total.reshape(sizes)
                entries += [total.sum(axis=tuple(b for b in range(len(sizes)) if b != a))[:-1] for a in range(len(sizes))]
            rows.append(np.concatenate([grad[:1], grad[1:] * scale[:n_num], low * grad[0] + inv * np.concatenate(entries), sums]))
        yield np.array(rows)

    return run


def blocks_of(table: DataFrame | RDD) -> RDD:
    """The blocks of a table from ``training_table`` or ``cache_table``."""
    return table.rdd if isinstance(table, DataFrame) else table


def model_passes(table: DataFrame | RDD, state: PreparedState, weights: dict[int, np.ndarray], threshold: float | Sequence[float] = 0.5) -> dict[int, dict]:
    """One job over the training table for several models: each one's summed gradient, losses and counts.

    ``threshold`` holds for all models, or names one for each.
    """
    thresholds = np.broadcast_to(threshold, len(weights)).tolist()
    run = _pass_function(state, [np.asarray(w, dtype=float) for w in weights.values()], thresholds)
    sums = total(blocks_of(table).mapPartitions(run), np.zeros((len(weights), 1 + state.width + len(SUMS))))
    cut = 1 + state.width
    return {k: {"grad": row[:cut]} | {name: float(v) if "loss" in name else int(v) for name, v in zip(SUMS, row[cut:])} for k, row in zip(weights, sums)}


class SharedTable:
    """A training table whose passes serve several models that are trained at the same time.

    Moving the rows costs more than working out one more model, so a pass waits
    until every model still in training has asked for one, and then runs once
    for all of them.
    """

    def __init__(self, table: DataFrame | RDD, models: int):
        self.table, self.training = table, models
        self.asked: list[dict] = []
        self.changed = threading.Condition()

    def full_pass(self, state: PreparedState, w: np.ndarray, threshold: float) -> dict:
        own = {"weights": w, "threshold": threshold}
        with self.changed:
            self.asked.append(own)
            self._run_if_complete(state)
            self.changed.wait_for(lambda: "sums" in own)
        # a pass that failed is tried again alone, so one model's fault does not stop the others
        return own["sums"] or full_pass(self.table, state, w, threshold)

    def leave(self, state: PreparedState) -> None:
        with self.changed:
            self.training -= 1
            self._run_if_complete(state)

    def _run_if_complete(self, state: PreparedState) -> None:
        if self.asked and len(self.asked) == self.training:
            asked, self.asked = self.asked, []
            sums = {}
            try:
                sums = model_passes(self.table, state, {k: a["weights"] for k, a in enumerate(asked)}, [a["threshold"] for a in asked])
            except Exception:
                if len(asked) == 1:
                    raise
            finally:
                for k, a in enumerate(asked):
                    a["sums"] = sums.get(k)
                self.changed.notify_all()


def train_together(table: DataFrame | RDD, state: PreparedState, runs: Sequence[Callable]) -> list:
    """Call each of ``runs`` with a table that shares its passes; a run's result, or the error it raised."""
    shared = SharedTable(table, len(runs))

    def outcome(run: Callable):
        try:
            return run(shared)
        except Exception as error:
            return error
        finally:
            shared.leave(state)

    with ThreadPoolExecutor(len(runs)) as pool:
        return list(pool.map(outcome, runs))


def full_pass(table: DataFrame | RDD | SharedTable, state: PreparedState, w: np.ndarray, threshold: float = 0.5) -> dict:
    """``model_passes`` for one model at weights ``w``."""
    if isinstance(table, SharedTable):
        return table.full_pass(state, w, threshold)
    return model_passes(table, state, {0: w}, threshold)[0]


def penalty_gradient(w: np.ndarray, penalty: str | None, reg_param: float) -> np.ndarray:
    """Gradient (subgradient for lasso) of the penalty; the bias is never penalised."""
    g = np.zeros_like(w)
    if penalty == "ridge":
        g[1:] = 2.0 * reg_param * w[1:]
    elif penalty == "lasso":
        g[1:] = reg_param * np.sign(w[1:])
    return g


# Packed bytes per cached partition of the training table.
PARTITION_BYTES = 4 << 20
LARGEST_PARTITION_BYTES = 256 << 20


def training_partitions(packed_bytes: int, cores: int, per_core: int = 4) -> int:
    """Pieces of about ``PARTITION_BYTES``, at most ``per_core`` a core unless they would grow too large."""
    wanted = math.ceil(packed_bytes / PARTITION_BYTES)
    return max(1, min(wanted, per_core * cores), math.ceil(packed_bytes / LARGEST_PARTITION_BYTES))


def cache_table(table: DataFrame, state: PreparedState, expected_rows: int) -> RDD:
    """Persist the blocks of the packed training table once, with partitions sized by bytes.

    Blocks are kept the way Python reads them: a pass over the cached blocks
    needs no query plan and copies them less often than one over a cached
    DataFrame.

    Every step is one job, and starting a task costs as much as some 100,000
    rows, so the table is cut into pieces of about ``PARTITION_BYTES`` packed
    bytes, one per core at most, and more only where a piece would exceed
    ``LARGEST_PARTITION_BYTES``.  ``MEMORY_AND_DISK`` lets partitions spill.
    """
    spark = table.sparkSession
    record = 4 * len(state.numeric) + np.dtype(_code_type(state)).itemsize * len(code_groups(state))
    parts = training_partitions(max(expected_rows, 1) * (record + 16), spark.sparkContext.defaultParallelism, per_core=1)
    return table.repartition(parts).rdd.map(lambda block: block).persist(StorageLevel.MEMORY_AND_DISK)


def train(
    table: DataFrame | RDD | SharedTable,
    state: PreparedState,
    config: TrainConfig,
    weights: np.ndarray | None = None,
) -> TrainResult:
    """Run ``config.steps`` full-batch steps on the train rows of a cached training table.

    Records train and test mean loss (no penalty) and the weights after every
    step, and the test confusion counts at the final weights.
    """
    config.validate()
    w = initial_weights(state.width, config.init, config.seed) if weights is None else np.asarray(weights, float)
    stats = full_pass(table, state, w, config.threshold)
    n_train = stats["train_n"]
    if n_train == 0:
        raise ValueError("no train rows to fit on")
    history = []
    for step in range(1, config.steps + 1):
        g = stats["grad"] / n_train + penalty_gradient(w, config.penalty, config.reg_param)
        w = w - config.learning_rate * g
        stats = full_pass(table, state, w, config.threshold)
        test_loss = stats["test_loss"] / stats["test_n"] if stats["test_n"] else None
        history.append((step, stats["train_loss"] / n_train, test_loss, [float(v) for v in w]))
    confusion = {k: int(stats[k]) for k in ("tp", "fn", "fp", "tn")}
    return TrainResult(w, history, confusion, n_train, stats["test_n"])
