"""Challenger training: the champion's sentiment heads fine-tuned on frozen encoder vectors.

Training keeps the trainer's settings: one epoch over shuffled mini-batches of 4 rows,
AdamW (decoupled weight decay 0.01, betas 0.9/0.999) at learning rate 2e-5, starting from
the champion; the mention heads are copied unchanged.

Mini-batch optimisation is sequential, so an epoch is split: the shuffled examples fall into a
fixed number of shards of about equal size, each shard is trained from the same weights by a
task of its own, and the results are averaged by the number of examples. A task reads its
shard as a stream and never holds it as a whole. Only weights pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.constants import (ASPECTS, BATCH_SIZE, CLASS_NAMES, EPOCHS, LEARNING_RATE, SEED,
                               VECTOR_WIDTH, WEIGHT_DECAY)
from tessera.operators.models import Head, Model

SHARDS = 16


@dataclass
class TrainingRun:
    model: Model
    epochs: int
    batch_size: int
    learning_rate: float
    train_samples: int
    steps: int
    avg_loss: float


def adamw_chunk(state: dict[str, np.ndarray], x: np.ndarray, targets: np.ndarray, batch: np.ndarray,
                trained: np.ndarray, lr: float, weight_decay: float,
                betas: tuple[float, float] = (0.9, 0.999), eps: float = 1e-8) -> dict[str, np.ndarray]:
    """Run the optimiser over consecutive batches of one chunk.

    ``x`` is (n, 32), ``targets`` (n, 8) model class ids, ``batch`` (n,) batch numbers in
    order; ``trained`` masks the aspects whose heads are trained. The loss of a batch is
    the mean cross-entropy over its rows and trained aspects.
    """
    w, b = state["w"].copy(), state["b"].copy()
    mw, vw, mb, vb = state["mw"].copy(), state["vw"].copy(), state["mb"].copy(), state["vb"].copy()
    step = int(state["step"])
    loss_sum = float(state["loss_sum"])
    seen = int(state["seen"])
    b1, b2 = betas
    aspects = np.flatnonzero(trained)
    bounds = np.flatnonzero(np.diff(batch)) + 1
    for lo, hi in zip(np.r_[0, bounds], np.r_[bounds, len(batch)]):
        xb, tb = x[lo:hi], targets[lo:hi]
        rows = hi - lo
        z = np.einsum("nd,akd->nak", xb, w) + b[None, :, :]
        zmax = z.max(axis=2, keepdims=True)
        e = np.exp(z - zmax)
        s = e.sum(axis=2, keepdims=True)
        p = e / s
        lse = (zmax + np.log(s))[:, :, 0]
        picked = np.take_along_axis(z, tb[:, :, None], axis=2)[:, :, 0]
        pair_loss = (lse - picked)[:, aspects]
        loss_sum += float(pair_loss.mean(axis=1).sum())
        seen += rows
        grad_z = p.copy()
        np.put_along_axis(grad_z, tb[:, :, None], np.take_along_axis(grad_z, tb[:, :, None], axis=2) - 1.0, axis=2)
        grad_z[:, ~trained, :] = 0.0
        grad_z /= rows * len(aspects)
        gw = np.einsum("nak,nd->akd", grad_z, xb)
        gb = grad_z.sum(axis=0)
        step += 1
        w *= np.where(trained[:, None, None], 1.0 - lr * weight_decay, 1.0)
        b *= np.where(trained[:, None], 1.0 - lr * weight_decay, 1.0)
        mw = b1 * mw + (1 - b1) * gw
        vw = b2 * vw + (1 - b2) * gw * gw
        mb = b1 * mb + (1 - b1) * gb
        vb = b2 * vb + (1 - b2) * gb * gb
        c1, c2 = 1 - b1 ** step, 1 - b2 ** step
        w -= lr * (mw / c1) / (np.sqrt(vw / c2) + eps) * trained[:, None, None]
        b -= lr * (mb / c1) / (np.sqrt(vb / c2) + eps) * trained[:, None]
    return {"w": w, "b": b, "mw": mw, "vw": vw, "mb": mb, "vb": vb,
            "step": np.array(step), "loss_sum": np.array(loss_sum), "seen": np.array(seen)}


def _initial_state(model: Model) -> tuple[dict[str, np.ndarray], np.ndarray]:
    w = np.zeros((len(ASPECTS), 3, VECTOR_WIDTH))
    b = np.zeros((len(ASPECTS), 3))
    trained = np.array([model.sentiment_ok(a) for a in ASPECTS])
    for i, a in enumerate(ASPECTS):
        if trained[i]:
            for k in range(3):
                head = model.sentiment[a][k][1]
                w[i, k] = head.weights
                b[i, k] = head.bias
    zeros = {"mw": np.zeros_like(w), "vw": np.zeros_like(w), "mb": np.zeros_like(b), "vb": np.zeros_like(b)}
    return {"w": w, "b": b, **zeros, "step": np.array(0), "loss_sum": np.array(0.0), "seen": np.array(0)}, trained


def _target_map(model: Model, trained: np.ndarray) -> np.ndarray:
    """(8, 3): the model's class id for each label id (0 NEG, 1 NEU, 2 POS)."""
    out = np.zeros((len(ASPECTS), 3), dtype=np.int64)
    for i, a in enumerate(ASPECTS):
        if trained[i]:
            out[i] = [model.class_of_name(a, n) for n in CLASS_NAMES]
    return out


def train_shards(examples: DataFrame, state: dict[str, np.ndarray], targets_of: np.ndarray, trained: np.ndarray,
                 seed: int, epoch: int, batch_size: int, lr: float, weight_decay: float,
                 shards: int) -> list[dict[str, np.ndarray]]:
    """One epoch of every shard, all from ``state``: the weights, loss and number of examples of each."""
    key = F.xxhash64(F.lit(seed), F.lit(epoch), F.col("row_id"))
    keyed = examples.select("row_id", "features", "labels", key.alias("_key"),
                            F.pmod(F.xxhash64(key), F.lit(shards)).alias("_shard"))

    def steps(current: dict[str, np.ndarray], rows: pd.DataFrame) -> dict[str, np.ndarray]:
        x = np.stack(rows["features"].to_numpy()).astype(np.float64)
        labels = np.stack(rows["labels"].to_numpy()).astype(np.int64)
        targets = targets_of[np.arange(len(ASPECTS))[None, :], labels]
        return adamw_chunk(current, x, targets, np.arange(len(rows)) // batch_size, trained, lr, weight_decay)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, current, waiting = None, state, None

        def finished() -> pd.DataFrame:
            end = steps(current, waiting) if len(waiting) else current
            return pd.DataFrame({"w": [end["w"].ravel()], "b": [end["b"].ravel()],
                                 "loss_sum": [float(end["loss_sum"])], "seen": [int(end["seen"])]})

        for batch in batches:
            for number, rows in batch.groupby("_shard", sort=False):
                if number != shard:
                    if shard is not None:
                        yield finished()
                    shard, current, waiting = number, state, rows.iloc[:0]
                # Rows that do not fill a batch wait for the next ones of their shard.
                rows = pd.concat([waiting, rows], ignore_index=True)
                full = len(rows) // batch_size * batch_size
                current = steps(current, rows[:full]) if full else current
                waiting = rows[full:]
        if shard is not None:
            yield finished()

    dealt = keyed.repartition(shards, "_shard").sortWithinPartitions("_shard", "_key", "row_id")
    rows = dealt.mapInPandas(run, "w array<double>, b array<double>, loss_sum double, seen bigint").collect()
    return [{"w": np.reshape(r["w"], state["w"].shape), "b": np.reshape(r["b"], state["b"].shape),
             "loss_sum": r["loss_sum"], "seen": r["seen"]} for r in rows]


def train(examples: DataFrame, champion: Model, version: str, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE,
          lr: float = LEARNING_RATE, seed: int = SEED, weight_decay: float = WEIGHT_DECAY,
          shards: int = SHARDS) -> TrainingRun:
    """Fine-tune the champion's sentiment heads on ``examples`` (``row_id``, ``features``, ``labels``)."""
    if epochs < 1:
        raise ValueError("training needs at least one epoch")
    start, trained = _initial_state(champion)
    targets_of = _target_map(champion, trained)
    state, losses, n = start, [], 0
    for epoch in range(epochs):
        done = train_shards(examples, state, targets_of, trained, seed, epoch, batch_size, lr, weight_decay, shards)
        n = sum(d["seen"] for d in done)
        if not n:
            raise ValueError("cannot train a challenger: the training set is empty")
        done.sort(key=lambda d: (d["seen"], d["loss_sum"]))  # sums in a fixed order give the same weights again
        state = start | {k: sum(d["seen"] * d[k] for d in done) / n for k in ("w", "b")}
        losses.append(sum(d["loss_sum"] for d in done) / n)
    model = Model(version, mention=dict(champion.mention))
    for i, a in enumerate(ASPECTS):
        if trained[i]:
            model.sentiment[a] = {
                k: (champion.sentiment[a][k][0], Head(state["w"][i, k].tolist(), float(state["b"][i, k])))
                for k in range(3)
            }
        elif a in champion.sentiment:
            model.sentiment[a] = dict(champion.sentiment[a])
    steps = epochs * math.ceil(n / batch_size)
    return TrainingRun(model, epochs, batch_size, lr, n, steps, float(np.mean(losses)))
