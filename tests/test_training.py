"""Challenger training: the optimiser, shards and the acceptance rule."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.constants import ASPECTS
from tessera.operators import metrics as mt
from tessera.operators import models as md
from tessera.operators import training as tr
from tessera.plans import models as pm


def _plain_loop_steps(w, b, x, t, batches, lr, wd, trained):
    """Plain per-parameter AdamW over mean cross-entropy, written as loops."""
    w, b = w.copy(), b.copy()
    m_w, v_w, m_b, v_b = np.zeros_like(w), np.zeros_like(w), np.zeros_like(b), np.zeros_like(b)
    step = 0
    aspects = [i for i in range(len(trained)) if trained[i]]
    for rows in batches:
        gw, gb = np.zeros_like(w), np.zeros_like(b)
        for r in rows:
            for a in aspects:
                z = w[a] @ x[r] + b[a]
                p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
                p[t[r, a]] -= 1
                gw[a] += np.outer(p, x[r]) / (len(rows) * len(aspects))
                gb[a] += p / (len(rows) * len(aspects))
        step += 1
        for params, grad, m, v in ((w, gw, m_w, v_w), (b, gb, m_b, v_b)):
            for a in aspects:
                params[a] *= 1 - lr * wd
                m[a] = 0.9 * m[a] + 0.1 * grad[a]
                v[a] = 0.999 * v[a] + 0.001 * grad[a] ** 2
                params[a] -= lr * (m[a] / (1 - 0.9 ** step)) / (np.sqrt(v[a] / (1 - 0.999 ** step)) + 1e-8)
    return w, b


def test_chunk_steps_match_plain_loops():
    rng = np.random.default_rng(1)
    n = 11
    x = rng.normal(size=(n, 32))
    t = rng.integers(0, 3, size=(n, 8))
    w, b = rng.normal(size=(8, 3, 32)), rng.normal(size=(8, 3))
    trained = np.array([True] * 7 + [False])
    state = {"w": w, "b": b, "mw": np.zeros_like(w), "vw": np.zeros_like(w), "mb": np.zeros_like(b),
             "vb": np.zeros_like(b), "step": np.array(0), "loss_sum": np.array(0.0), "seen": np.array(0)}
    batch = np.arange(n) // 4
    got = tr.adamw_chunk(state, x, t, batch, trained, 1e-2, 0.01)
    want_w, want_b = _plain_loop_steps(w, b, x, t, [list(range(i, min(i + 4, n))) for i in range(0, n, 4)],
                                      1e-2, 0.01, trained)
    assert np.allclose(got["w"], want_w) and np.allclose(got["b"], want_b)
    assert int(got["step"]) == 3 and int(got["seen"]) == n
    assert np.array_equal(got["w"][7], w[7])


def test_shards_are_averaged_by_their_examples(spark, sf001):
    champion = pm.load(spark, sf001)
    ex = pm.examples(spark, sf001, "train").cache()
    state, trained = tr._initial_state(champion)
    done = tr.train_shards(ex, state, tr._target_map(champion, trained), trained, 42, 0, 4, 1e-3, 0.01, 3)
    assert len(done) == 3 and sum(d["seen"] for d in done) == ex.count()
    run = tr.train(ex, champion, "c1", lr=1e-3, shards=3)
    want = sum(d["seen"] * d["w"] for d in done) / ex.count()
    for i, a in enumerate(ASPECTS):
        if champion.sentiment_ok(a):
            assert np.allclose([run.model.sentiment[a][k][1].weights for k in range(3)], want[i])


def test_small_arrow_batches_do_not_change_the_result(spark, sf001):
    champion = pm.load(spark, sf001)
    ex = pm.examples(spark, sf001, "train").cache()
    whole = tr.train(ex, champion, "c1", shards=2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        parts = tr.train(ex, champion, "c2", shards=2)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for a in ASPECTS:
        if champion.sentiment_ok(a):
            assert all(np.allclose(whole.model.sentiment[a][k][1].weights, parts.model.sentiment[a][k][1].weights)
                       for k in range(3))
    assert whole.avg_loss == pytest.approx(parts.avg_loss)


def test_challenger_is_accepted(spark, sf001):
    champion = pm.load(spark, sf001)
    ex = pm.examples(spark, sf001, "train").cache()
    run = tr.train(ex, champion, "absa-test")
    n = ex.count()
    assert run.train_samples == n and run.steps == math.ceil(n / 4)
    assert run.model.mention.keys() == champion.mention.keys()
    before = mt.mean_loss(ex, champion).first()["loss"]
    after = mt.mean_loss(ex, run.model).first()["loss"]
    assert after <= before * (1 + 1e-6)
    assert 0 < run.avg_loss <= before + 1e-3
    heads = md.heads_frame(spark, run.model)
    base = spark.read.parquet(f"{sf001}/model_heads.parquet").where(f"model_version = '{champion.version}'")
    problems = {r["model_version"]: r["problems"] for r in md.shape_problems(heads.unionByName(base)).collect()}
    assert problems["absa-test"] == problems[champion.version]


def test_empty_training_set_is_an_error(spark, sf001):
    ex = pm.examples(spark, sf001, "train").limit(0)
    with pytest.raises(ValueError, match="empty"):
        tr.train(ex, pm.load(spark, sf001), "never")
