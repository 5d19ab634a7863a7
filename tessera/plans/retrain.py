"""The retraining cycle: prepare data, train a challenger, evaluate both models on one
validation snapshot, decide, and publish the result where the scoring stream looks.

A model registry here is two tables the caller owns: heads (``model_heads`` plus every
stored challenger) and decisions (``promotion_log`` plus every appended decision). The
scoring stream reads the same two, so a promotion reaches its next micro-batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.constants import BATCH_SIZE, EPOCHS, LEARNING_RATE, SEED, TRAIN_SAMPLE_RATE
from tessera.operators import metrics as mt
from tessera.operators import models as md
from tessera.operators import promotion as pr
from tessera.operators import training as tr
from tessera.plans import models as pm
from tessera.session import lineage_cut, run_folder
from tessera.sources import stored_tables


@dataclass
class Registry:
    """Where heads and decisions live: the base tables plus the caller's own stores."""

    spark: SparkSession
    folder: str
    model_store: str
    decision_log: str

    def heads(self) -> DataFrame:
        base = pm.heads(self.spark, self.folder)
        return base.unionByName(stored_tables.read(self.spark, self.model_store, base.schema))

    def decisions(self) -> DataFrame:
        base = pm.promotion_log(self.spark, self.folder).select(*[f.name for f in pr.DECISION.fields])
        extra = pr.read_log(self.spark, self.decision_log)
        return reduce(DataFrame.unionByName, [base, extra])

    def champion(self) -> str:
        return md.champion_version(self.heads(), self.decisions())

    def store(self, model: md.Model) -> str:
        """Write a new version's heads; an existing version is never overwritten."""
        path = f"{self.model_store.rstrip('/')}/model_version={model.version}"
        md.heads_frame(self.spark, model).drop("model_version").write.mode("errorifexists").parquet(path)
        return path

    def back_up(self, version: str) -> str:
        """Keep a copy of a version's heads outside the base tables; returns its folder."""
        path = f"{self.model_store.rstrip('/')}_backups/model_version={version}"
        self.heads().where(F.col("model_version") == version).write.mode("ignore").parquet(path)
        return path

    def store_run(self, run: tr.TrainingRun) -> str:
        """Store a trained challenger and its training summary beside the model store."""
        path = self.store(run.model)
        summary_frame(self.spark, run).coalesce(1).write.mode("errorifexists").json(
            f"{self.model_store.rstrip('/')}_summaries/model_version={run.model.version}")
        return path


def registry_for(spark: SparkSession, folder: str, work: str | None = None) -> Registry:
    work = work or run_folder(spark, "registry")
    return Registry(spark, folder, f"{work}/models", f"{work}/decisions")


def new_version(existing: list[str], now: dt.datetime | None = None) -> str:
    """``absa-YYYYMMDD_HHMMSS`` of now, moved on by seconds until it is unused."""
    now = now or dt.datetime.now(dt.timezone.utc)
    while True:
        v = f"absa-{now:%Y%m%d_%H%M%S}"
        if v not in existing:
            return v
        now += dt.timedelta(seconds=1)


def train_challenger(reg: Registry, rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED, epochs: int = EPOCHS,
                     batch_size: int = BATCH_SIZE, lr: float = LEARNING_RATE) -> tr.TrainingRun:
    spark = reg.spark
    heads = reg.heads()
    champion = md.load_model(heads, reg.champion())
    existing = [r[0] for r in heads.select("model_version").distinct().collect()]
    train_rows = pm.examples(spark, reg.folder, "train", rate, seed)
    return tr.train(train_rows, champion, new_version(existing), epochs, batch_size, lr, seed)


def summary_frame(spark: SparkSession, run: tr.TrainingRun) -> DataFrame:
    """One row: settings, examples, steps and the mean training loss of a run."""
    return spark.createDataFrame(
        [(run.model.version, run.epochs, run.batch_size, run.learning_rate, run.train_samples, run.steps,
          run.avg_loss)],
        "model_version string, epochs int, batch_size int, learning_rate double, train_samples bigint, "
        "steps bigint, avg_loss double",
    )


def challenger_training(spark: SparkSession, folder: str) -> DataFrame:
    """Heads of a challenger trained from the champion on the sampled training examples."""
    reg = registry_for(spark, folder)
    run = train_challenger(reg)
    reg.store_run(run)
    return md.heads_frame(spark, run.model).drop("created_at").select(
        "model_version", "head", "aspect", "class_id", "class_name", "weights", "bias")


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Settings, sizes and mean loss of a challenger training run."""
    reg = registry_for(spark, folder)
    run = train_challenger(reg)
    reg.store_run(run)
    return summary_frame(spark, run)


def _latest_pending(reg: Registry) -> str:
    row = md.pending(reg.heads(), reg.decisions()).orderBy(F.col("created_at").desc(), F.col("model_version").desc()).first()
    if row is None:
        raise LookupError("no challenger awaits a decision")
    return row["model_version"]


def compare(reg: Registry, challenger: str | None = None) -> tuple[str, str | None, DataFrame | None, DataFrame]:
    """Score champion and challenger on one validation snapshot; returns both metrics."""
    spark = reg.spark
    heads = reg.heads()
    challenger = challenger or _latest_pending(reg)
    new_model = md.load_model(heads, challenger)
    mt.require_servable(new_model)
    snapshot = lineage_cut(pm.examples(spark, reg.folder, "val"))
    fingerprint = pm.dataset_fingerprint(snapshot)
    store = f"{reg.model_store.rstrip('/')}_metrics"
    new = pm.evaluate_stored(spark, snapshot, new_model, store, fingerprint)
    champion = reg.champion()
    old = None
    try:
        old_model = md.load_model(heads, champion)
        old = pm.evaluate_stored(spark, snapshot, old_model, store, fingerprint)
    except (LookupError, ValueError):
        old = None
    return challenger, champion, old, new


def champion_challenger_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Champion and challenger F1 side by side per aspect and overall."""
    _, _, old, new = compare(registry_for(spark, folder))
    return pr.pairing(old, new)


def decide(reg: Registry, challenger: str | None = None) -> DataFrame:
    """Score, decide and append the decision to the registry's log; returns the record.

    The replaced champion is backed up before the decision takes effect. A decision that
    another one has overtaken is refused.
    """
    number = pr.next_number(reg.spark, reg.decision_log)
    challenger, champion, old, new = compare(reg, challenger)
    backup = reg.back_up(champion) if old is not None else None
    record = lineage_cut(pr.decision(challenger, old, new, backup_path=backup))
    pr.append_decision(record, reg.decision_log, number)
    return record


def promotion_decision(spark: SparkSession, folder: str, registry: Registry | None = None) -> DataFrame:
    """The decision record for the latest pending challenger, appended to the registry's log.

    Pass the registry that the scoring stream reads; by default a new one is made from the tables.
    """
    return decide(registry or registry_for(spark, folder))


def retrain_cycle(spark: SparkSession, folder: str, registry: Registry | None = None) -> DataFrame:
    """Train a challenger from the champion, score both on one snapshot and decide.

    Returns one row: the challenger, the training loss, both F1 scores, the decision and
    the champion afterwards, which a scoring stream on the same registry uses from its next
    batch on.
    """
    reg = registry or registry_for(spark, folder)
    run = train_challenger(reg)
    reg.store_run(run)
    record = decide(reg, run.model.version).first()
    return spark.createDataFrame(
        [(run.model.version, run.train_samples, run.avg_loss, record["old_f1"], record["new_f1"],
          record["status"], reg.champion())],
        "challenger string, train_samples bigint, avg_loss double, old_f1 double, new_f1 double, "
        "status string, champion string",
    )
