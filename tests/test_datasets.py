"""Text cleaning, label normalisation and the exact hash-order sample."""

from __future__ import annotations

import hashlib
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import datasets as ds


def test_label_tokens_map_to_classes(spark):
    tokens = ["-1", "0", "1", "2", "3", "-1.7", "1.0", " 2", "-2", "0.0", "", None, "abc", "-0.5"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(ds.label_class(F.col("t"))).collect()]
    assert got == [0, 1, 2, 2, 1, 0, 2, 2, 1, 1, None, None, None, 1]


def test_cleaning_drops_blank_and_missing_and_strips_unicode_space(spark):
    # Review texts made up for the test.
    texts = [None, "", " \t\n", " giao hàng nhanh\n", "NA", "nan", " ok　", "​zero​",
             "\r\nline\r\n", "N/A ", " "]
    df = spark.createDataFrame([(t,) for t in texts], "review string")
    got = [r[0] for r in df.select(ds.clean_text(F.col("review"))).collect()]
    assert got == [None, None, None, "giao hàng nhanh", None, None, "ok", "​zero​", "line", "N/A", None]


def _candidates(spark, n):
    return spark.createDataFrame([(i,) for i in range(1, n + 1)], "row_id long")


def test_training_sample_sizes(spark):
    for n, k in [(25, 2), (10, 1), (9, 0)]:
        assert ds.training_sample(_candidates(spark, n), 0.1, 42).count() == k
    assert ds.training_sample(_candidates(spark, 7), 1.0, 42).count() == 7


def test_training_sample_is_the_md5_order(spark):
    n = 537
    ids = [r[0] for r in ds.training_sample(_candidates(spark, n), 0.1, 42).collect()]
    want = sorted(range(1, n + 1), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))[: math.floor(n * 0.1)]
    assert sorted(ids) == sorted(want)


def test_examples_need_a_full_vector(spark):
    prepared = spark.createDataFrame([(1, "train", "a", *[1] * 8), (2, "val", "b", *[0] * 8)],
                                     "row_id long, split string, text string, " + ", ".join(f"{a} int" for a in ds.ASPECTS))
    vectors = spark.createDataFrame([(1, [0.5] * 32), (2, [0.5] * 31)], "row_id long, vec array<float>")
    got = ds.examples(prepared, vectors).collect()
    assert [r["row_id"] for r in got] == [1] and got[0]["labels"] == [1] * 8


def test_mix_estimate_error_bound(spark, sf001):
    from tessera.operators import sentiment as st

    results = spark.read.parquet(f"{sf001}/sentiment_results.parquet").cache()
    exact = {r["sentiment"]: r["share"] for r in st.overall_mix(st.aspect_counts(results)).collect()}
    bound = 1.6 / math.sqrt(100)
    for seed in range(8):
        est = {r["sentiment"]: r for r in st.mix_estimate(results, 100, seed).collect()}
        assert abs(sum(r["share"] for r in est.values()) - 1) < 1e-9
        assert all(r["sampled_rows"] == 100 for r in est.values())
        assert all(abs(est[s]["share"] - exact[s]) <= bound for s in exact)
    full = {r["sentiment"]: r["share"] for r in st.mix_estimate(results, 10**6, 1).collect()}
    assert all(abs(full[s] - exact[s]) < 1e-12 for s in exact)


def test_prepared_outputs_replace_earlier_ones(spark, sf001, scratch):
    from tessera.plans import datasets as pd_

    first = pd_.write_prepared(spark, sf001, scratch)
    assert pd_.latest_prepared(spark, scratch) == first
    again = pd_.write_prepared(spark, sf001, scratch, rate=0.2)
    assert pd_.latest_prepared(spark, scratch) == again != first
    for paths, rate in ((first, 0.1), (again, 0.2)):
        want = pd_.dataset_summary(spark, sf001, rate).first()
        assert spark.read.json(paths["train"]).count() == want["train_samples"]
        assert spark.read.json(paths["metadata"]).first()["val_valid"] == spark.read.json(paths["val"]).count()


_SPACES = ["", " ", "\t", "\n", " ", "　", "\r\n"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["", "-", "+"]), st.integers(0, 12), st.sampled_from(["", ".", ".0", ".5", ".99"]),
                          st.sampled_from(_SPACES), st.sampled_from(_SPACES)), min_size=1, max_size=30))
def test_label_classes_follow_decimal_truncation(spark, tokens):
    from decimal import Decimal

    texts = [f"{lead}{sign}{whole}{frac}{trail}" for sign, whole, frac, lead, trail in tokens]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(ds.label_class(F.col("t"))).collect()]
    mapping = {-1: 0, 0: 1, 1: 2, 2: 2}
    want = []
    for t in texts:
        core = t.strip()
        try:
            value = Decimal(core)
        except Exception:
            want.append(None)
            continue
        want.append(mapping.get(int(value), 1))
    assert got == want
