"""The review service retrains while its stream runs, and replayed topics come in batches of a given size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import retrain, streams
from tessera.plans.models import model_evaluation
from tessera.sources import topics
from tessera.sources.tables import table_path


@pytest.mark.parametrize("better", [True, False])
def test_the_winner_labels_the_rest(spark, sf001, monkeypatch, better):
    seen = {}
    score, cycle = streams.score_stream, streams.retrain_cycle

    def watched(stream, registry, results, *args, **named):
        seen["results"], seen["registry"] = results, registry
        seen["sink"] = score(stream, registry, results, *args, **named)
        return seen["sink"]

    def decided(session, folder, registry):
        if better:  # train long enough to beat the champion
            monkeypatch.setattr(retrain, "train_challenger", lambda reg, train=retrain.train_challenger: train(reg, rate=1.0, epochs=3, lr=0.02))
        else:  # take the challenger apart
            def worse(reg, train=retrain.train_challenger):
                run = train(reg)
                for heads in run.model.sentiment.values():
                    for _, head in heads.values():
                        head.weights = [-w for w in head.weights]
                return run
            monkeypatch.setattr(retrain, "train_challenger", worse)
        return cycle(session, folder, registry)

    monkeypatch.setattr(streams, "score_stream", watched)
    monkeypatch.setattr(streams, "retrain_cycle", decided)
    row = streams.review_model_lifecycle(spark, sf001).first()
    messages = spark.read.parquet(table_path(sf001, "review_messages")).count()
    assert row["scored_before"] > 0 < row["scored_after"] and row["scored_before"] + row["scored_after"] == messages
    assert row["status"] == ("UPDATED" if better else "SKIPPED_WORSE") and (row["new_f1"] > row["old_f1"]) == better
    assert row["serving_model"] == (row["new_model"] if better else row["old_model"])
    by_model = {r[0]: r[1] for r in spark.read.parquet(seen["results"]).groupBy("model_version").count().collect()}
    assert by_model == ({row["old_model"]: row["scored_before"], row["new_model"]: row["scored_after"]} if better
                        else {row["old_model"]: messages})
    assert row["old_f1"] == pytest.approx(model_evaluation(spark, sf001, row["old_model"]).where("aspect = 'overall'").first()["f1"])
    log = seen["registry"].decisions().where(F.col("model_version") == row["new_model"]).collect()
    assert len(log) == 1 and (log[0]["backup_path"] is not None) == better


def test_replayed_batches_hold_at_most_the_given_messages(spark, sf001):
    sizes = []
    path = table_path(sf001, "review_messages")
    query = topics.capped_stream(spark, path, 150).writeStream.foreachBatch(
        lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(sizes) == spark.read.parquet(path).count() and max(sizes) <= 150 < sum(sizes)
