"""Review messages: publishing and decoding."""

from __future__ import annotations

import json

from tessera.operators import reviews as rv


def test_publish_writes_null_for_blank_and_missing(spark):
    # Feed lines made up for the test.
    feed = spark.createDataFrame([(1, "Hàng đẹp"), (2, None), (3, ""), (4, "NaN"), (5, " ok ")],
                                 "line_no long, text string")
    got = {r["id"]: r for r in rv.publishable_reviews(feed).collect()}
    assert json.loads(got[0]["value"]) == {"id": 0, "review": "Hàng đẹp"}
    for i in (1, 2, 3):
        assert json.loads(got[i]["value"]) == {"id": i, "review": None}
    assert got[4]["review"] == " ok "


def test_decode_ids_text_and_nan(spark):
    raws = [b'{"id": 3, "review": "caf\\u00e9 ngon"}', b'{"id": "7", "review": "raw \xc3\xa9"}',
            b'{"id": 4, "review": NaN}', b'{"id": 5, "review": null}', b'{"review": "x"}', b'{"id": 9, "rev',
            b"", b'{"id": 6, "review": "\\"NaN\\""}']
    msgs = spark.createDataFrame([(0, i, r) for i, r in enumerate(raws)], "partition int, offset long, value binary")
    got = [(r["id"], r["text"]) for r in rv.decode_review_messages(msgs).orderBy("offset").collect()]
    assert got == [("3", "café ngon"), ("7", "raw é"), ("4", "NaN"), ("5", None), (None, "x"), (None, None),
                   (None, None), ("6", '"NaN"')]


def test_hashing_tokens_shape(spark):
    df = spark.createDataFrame([("một hai ba",), ("",), (" ".join(["w"] * 100),)], "text string")
    from pyspark.sql import functions as F

    ids, mask = rv.hashing_tokens(F.col("text"))
    rows = df.select(ids.alias("i"), mask.alias("m")).collect()
    for r in rows:
        assert len(r["i"]) == 64 and len(r["m"]) == 64 and r["i"][0] == rv.BOS
    assert sum(rows[0]["m"]) == 5 and sum(rows[1]["m"]) == 2 and sum(rows[2]["m"]) == 64


def test_caller_tokenizer_runs_per_task(spark):
    def factory():
        from tokenizers import Tokenizer
        from tokenizers.models import WordLevel
        from tokenizers.pre_tokenizers import Whitespace

        vocab = {"<s>": 0, "<pad>": 1, "</s>": 2, "<unk>": 3, "giao": 4, "hàng": 5, "nhanh": 6}
        tok = Tokenizer(WordLevel(vocab, unk_token="<unk>"))
        tok.pre_tokenizer = Whitespace()
        return tok

    df = spark.createDataFrame([("giao hàng nhanh",), ("lạ",), (None,)], "text string")
    rows = rv.tokenise_with(df, "text", factory, max_len=6).collect()
    assert rows[0]["input_ids"] == [4, 5, 6, 1, 1, 1] and rows[0]["attention_mask"] == [1, 1, 1, 0, 0, 0]
    assert rows[1]["input_ids"][0] == 3 and rows[2]["attention_mask"] == [0] * 6


def test_a_cut_text_keeps_its_end_token(spark):
    def factory():
        from tokenizers import Tokenizer
        from tokenizers.models import WordLevel
        from tokenizers.pre_tokenizers import Whitespace
        from tokenizers.processors import TemplateProcessing

        tok = Tokenizer(WordLevel({"<s>": 0, "<pad>": 1, "</s>": 2, "<unk>": 3}, unk_token="<unk>"))
        tok.pre_tokenizer = Whitespace()
        tok.post_processor = TemplateProcessing(single="<s> $A </s>", special_tokens=[("<s>", 0), ("</s>", 2)])
        return tok

    rows = rv.tokenise_with(spark.createDataFrame([("a b c d e",), ("a b c d",), ("a",)], "text string"), "text", factory, 6).collect()
    assert [r["input_ids"] for r in rows] == [[0, 3, 3, 3, 3, 2], [0, 3, 3, 3, 3, 2], [0, 3, 2, 1, 1, 1]]


def test_decode_matches_python_on_both_table_sets(spark, data_dir):
    import math
    import os

    import pyarrow.parquet as pq

    for sub in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sub)
        msgs = spark.read.parquet(f"{folder}/review_messages.parquet")
        got = {(r["partition"], r["offset"]): r for r in rv.decode_review_messages(msgs).collect()}
        for rec in pq.read_table(f"{folder}/review_messages.parquet").to_pylist():
            try:
                j = json.loads(rec["value"].decode("utf-8"))
            except ValueError:
                j = None
            if not isinstance(j, dict):
                want = (None, None)
            else:
                i, t = j.get("id"), j.get("review")
                i = str(i) if isinstance(i, int) and not isinstance(i, bool) else (i if isinstance(i, str) else None)
                t = "NaN" if isinstance(t, float) and math.isnan(t) else (t if isinstance(t, str) else None)
                want = (i, t)
            r = got[(rec["partition"], rec["offset"])]
            assert (r["id"], r["text"]) == want, (sub, rec["offset"], rec["value"][:80])


def test_id_reuse_matches_python(spark, sf001):
    import hashlib

    import pyarrow.parquet as pq

    msgs = spark.read.parquet(f"{sf001}/review_messages.parquet")
    got = {r["id"]: r for r in rv.id_reuse(msgs).collect()}
    decoded = {(r["partition"], r["offset"]): r for r in rv.decode_review_messages(msgs).collect()}
    groups: dict = {}
    for rec in pq.read_table(f"{sf001}/review_messages.parquet").to_pylist():
        d = decoded[(rec["partition"], rec["offset"])]
        if d["id"] is not None:
            groups.setdefault(d["id"], []).append((rec["value"], d["text"], rec["offset"]))
    assert set(got) == set(groups)
    for i, items in groups.items():
        assert got[i]["messages"] == len(items)
        assert got[i]["redeliveries"] == len(items) - len({hashlib.sha256(v).digest() for v, _, _ in items})
        assert got[i]["distinct_texts"] == len({t for _, t, _ in items if t is not None})
