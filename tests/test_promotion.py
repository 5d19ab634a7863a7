"""Promotion: decisions are numbered before models are compared, and a replaced champion is kept."""

from __future__ import annotations

import pytest

from tessera.operators import models as md
from tessera.plans import retrain

CHALLENGER = "absa-20260310_073000"


def test_an_overtaken_decision_is_refused(spark, sf001, scratch, monkeypatch):
    reg = retrain.registry_for(spark, sf001, f"{scratch}/registry")
    compare = retrain.compare

    def overtaken(registry, challenger=None):
        found = compare(registry, challenger)
        monkeypatch.setattr(retrain, "compare", compare)
        retrain.decide(registry, challenger)
        return found

    monkeypatch.setattr(retrain, "compare", overtaken)
    with pytest.raises(RuntimeError, match="another decision"):
        retrain.decide(reg, CHALLENGER)
    assert reg.decisions().where(f"model_version = '{CHALLENGER}'").count() == 1


def test_the_replaced_champion_can_be_loaded(spark, sf001, scratch):
    reg = retrain.registry_for(spark, sf001, f"{scratch}/registry")
    before = reg.champion()
    record = retrain.promotion_decision(spark, sf001, reg).first()
    assert record["status"] == "UPDATED" and reg.champion() == record["model_version"] != before
    kept = md.load_model(spark.read.parquet(record["backup_path"]), before)
    assert kept.sentiment == md.load_model(reg.heads(), before).sentiment
