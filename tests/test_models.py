"""Scoring, metrics, loss, validation, the registry and the promotion rule."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.constants import ASPECTS
from tessera.functions.numeric import softmax3
from tessera.operators import metrics as mt
from tessera.operators import models as md
from tessera.operators import promotion as pr
from tessera.plans import models as pm


def _pairs(spark, per_aspect):
    names = ["NEG", "NEU", "POS"]
    rows = [(i, a, names[l], names[p]) for a, (labels, preds) in per_aspect.items()
            for i, (l, p) in enumerate(zip(labels, preds))]
    return spark.createDataFrame(rows, "row_id long, aspect string, label string, prediction string")


def test_accuracy_and_macro_f1_examples(spark):
    one = {"price": ([0, 0, 1, 1, 0, 1], [0, 1, 1, 1, 0, 2])}
    got = {r["aspect"]: r for r in mt.scores(mt.confusion(_pairs(spark, one))).collect()}
    assert round(got["price"]["accuracy"], 6) == 0.666667 and round(got["price"]["f1"], 6) == 0.488889
    same = {"price": ([2] * 6, [2] * 6)}
    got = {r["aspect"]: r for r in mt.scores(mt.confusion(_pairs(spark, same))).collect()}
    assert got["price"]["accuracy"] == 1 and got["price"]["f1"] == 1
    both = {"price": one["price"], "shipping": same["price"]}
    got = {r["aspect"]: r for r in mt.scores(mt.confusion(_pairs(spark, both))).collect()}
    assert round(got["overall"]["accuracy"], 6) == 0.833333 and round(got["overall"]["f1"], 6) == 0.796581
    assert got["overall"]["pairs"] == 12


def _model(version="m1", names=("NEG", "NEU", "POS"), scale=0.0):
    m = md.Model(version)
    rng = np.random.default_rng(7)
    for a in ASPECTS:
        m.sentiment[a] = {k: (names[k], md.Head((rng.normal(size=32) * scale).tolist(), 0.0)) for k in range(3)}
        m.mention[a] = md.Head([0.0] * 32, 0.0)
    return m


def test_equal_logits_give_ln3(spark):
    ex = spark.createDataFrame([(1, "train", [0.1] * 32, [0, 1, 2, 0, 1, 2, 0, 1])],
                               "row_id long, split string, features array<float>, labels array<int>")
    row = mt.mean_loss(ex, _model()).first()
    assert row["pairs"] == 8 and round(row["loss"], 6) == round(math.log(3), 6)


def test_logits_and_labels_match_numpy(spark, sf001):
    model = pm.load(spark, sf001, "absa-20260301_220000")
    vectors = spark.read.parquet(f"{sf001}/review_vectors.parquet").where(F.size("vec") == 32).limit(50).collect()
    df = spark.createDataFrame([(r["row_id"], r["vec"]) for r in vectors], "row_id long, vec array<float>")
    got = {(r["row_id"], r["aspect"]): r for r in md.aspect_logits(df, model).collect()}
    labels = {r["row_id"]: r for r in md.label_reviews(df, model).collect()}
    for r in vectors:
        x = np.array(r["vec"], dtype=np.float64)
        for a in ASPECTS:
            if not model.sentiment_ok(a):
                assert got[(r["row_id"], a)]["sentiment_logits"] is None
                continue
            z = [float(np.dot(model.sentiment[a][k][1].weights, x) + model.sentiment[a][k][1].bias) for k in range(3)]
            assert np.allclose(got[(r["row_id"], a)]["sentiment_logits"], z, atol=1e-9)
            assert labels[r["row_id"]][a] == model.class_name(a, int(np.argmax(z)))


def test_softmax_is_stable_and_sums_to_one(spark):
    df = spark.createDataFrame([([1000.0, 999.0, -1000.0],), ([5.0, 0.0, 0.0],)], "z array<double>")
    rows = df.select(softmax3(F.col("z")).alias("p"), md.predicted_class(F.col("z")).alias("k")).collect()
    for r in rows:
        assert abs(sum(r["p"]) - 1) < 1e-12 and all(p >= 0 for p in r["p"])
    assert rows[1]["k"] == 0


def test_ties_go_to_smallest_class(spark):
    df = spark.createDataFrame([([1.0, 1.0, 1.0],), ([0.0, 2.0, 2.0],)], "z array<double>")
    assert [r[0] for r in df.select(md.predicted_class(F.col("z"))).collect()] == [0, 1]


def test_shape_validation_lists_problems(spark):
    good = _model("good").to_rows()
    no_mention = [r for r in _model("nomention").to_rows() if r[1] != "mention"]
    short = [r if not (r[1] == "sentiment" and r[2] == "size" and r[3] == 1) else (*r[:5], [0.0] * 31, r[6])
             for r in _model("short").to_rows()]
    swapped = [r if not (r[1] == "sentiment" and r[2] == "price") else (*r[:4], {0: "POS", 1: "NEU", 2: "NEG"}[r[3]], *r[5:])
               for r in _model("swapped").to_rows()]
    missing = [r for r in _model("missing").to_rows() if not (r[2] == "others" and r[3] == 2)]
    heads = spark.createDataFrame(good + no_mention + short + swapped + missing,
                                  "model_version string, head string, aspect string, class_id int, class_name string, "
                                  "weights array<double>, bias double")
    got = {r["model_version"]: (r["ok"], r["problems"]) for r in md.shape_problems(heads).collect()}
    assert got["good"] == (True, [])
    assert got["nomention"] == (True, ["missing_mention_head"])
    assert got["short"] == (False, ["weights_length"])
    assert got["swapped"] == (False, ["class_names"])
    assert got["missing"][0] is False and "missing_sentiment_row" in got["missing"][1]


def test_promotion_rule_examples(spark):
    df = spark.createDataFrame([(0.5, 0.6), (0.5, 0.5), (0.0, 0.1), (0.0, 0.0)], "old double, new double")
    got = [r[0] for r in df.select(pr.status(F.col("old"), F.col("new"))).collect()]
    assert got == ["UPDATED", "SKIPPED_WORSE", "UPDATED", "SKIPPED_WORSE"]


def test_registry_on_the_tables(spark, sf001):
    champ = pm.champion_version(spark, sf001).first()
    log = spark.read.parquet(f"{sf001}/promotion_log.parquet").collect()
    updated = sorted((r["timestamp"], r["model_version"]) for r in log if r["status"] == "UPDATED")
    assert champ["model_version"] == updated[-1][1] and champ["promotions"] == len(updated)
    table = {r["model_version"]: r for r in pm.model_version_table(spark, sf001).collect()}
    assert table[champ["model_version"]]["role"] == "champion"
    assert sum(1 for r in table.values() if r["seq"] == 0) == 1
    pending = {r["model_version"] for r in pm.pending_challengers(spark, sf001).collect()}
    assert all(table[v]["role"] == "pending" for v in pending)


def test_evaluation_is_stored_once(spark, sf001, scratch):
    model = pm.load(spark, sf001)
    val = pm.examples(spark, sf001, "val")
    first = sorted(map(tuple, pm.evaluate_stored(spark, val, model, store=scratch).collect()))
    second = sorted(map(tuple, pm.evaluate_stored(spark, val, model, store=scratch).collect()))
    assert first == second and len(first) == 9
    overall = [r for r in first if r[1] == "overall"][0]
    assert overall[2] == 8 * val.count()


def test_python_checks_agree_with_stored_head_checks(spark, data_dir):
    import os

    for sub in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sub)
        heads = pm.heads(spark, folder)
        stored = {r["model_version"]: r["problems"] for r in md.shape_problems(heads).collect()}
        for version, problems in stored.items():
            assert md.load_model(heads, version).problems() == problems, (sub, version)


def test_evaluation_matches_numpy_from_the_tables(spark, sf001):
    from tessera.plans import datasets as pds
    from tests.oracle import duck

    con = duck(sf001)
    val = con.execute(f"SELECT * FROM ({pds.PREPARED_DATASET_SQL}) WHERE split = 'val'").fetchall()
    cols = [d[0] for d in con.description]
    vecs = {r[0]: r[1] for r in con.execute("SELECT row_id, vec FROM review_vectors WHERE len(vec) = 32").fetchall()}
    model = pm.load(spark, sf001)
    names = ["NEG", "NEU", "POS"]
    pairs = {a: [] for a in ASPECTS}
    for row in val:
        rec = dict(zip(cols, row))
        if rec["row_id"] not in vecs:
            continue
        x = np.array(vecs[rec["row_id"]], dtype=np.float64)
        for a in ASPECTS:
            z = [np.dot(model.sentiment[a][k][1].weights, x) + model.sentiment[a][k][1].bias for k in range(3)]
            pairs[a].append((names[rec[a]], model.class_name(a, int(np.argmax(z)))))

    def score(ps):
        acc = sum(l == p for l, p in ps) / len(ps)
        classes = {c for pair in ps for c in pair}
        f1 = np.mean([2 * sum(l == p == c for l, p in ps) / (sum(l == c for l, _ in ps) + sum(p == c for _, p in ps))
                      for c in classes])
        return acc, f1

    got = {r["aspect"]: r for r in pm.model_evaluation(spark, sf001).collect()}
    for a in ASPECTS:
        acc, f1 = score(pairs[a])
        assert got[a]["accuracy"] == pytest.approx(acc) and got[a]["f1"] == pytest.approx(f1)
    acc, f1 = score([p for a in ASPECTS for p in pairs[a]])
    assert got["overall"]["accuracy"] == pytest.approx(acc) and got["overall"]["f1"] == pytest.approx(f1)


def test_decision_label_is_utc_in_any_session_zone(spark):
    one = spark.createDataFrame([("overall", 0.5), ("price", 0.5)], "aspect string, f1 double").withColumn(
        "accuracy", F.lit(1.0))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        # 17:00:05 at UTC+7 is 10:00:05 UTC.
        clock = F.lit("2026-03-02 17:00:05").cast("timestamp")
        label = pr.decision("c", None, one, clock=clock).first()["timestamp"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert label == "20260302_100005"
