"""Model quality on labelled examples: prediction pairs, confusion counts, accuracy,
macro-F1 and the multi-aspect cross-entropy.

Examples carry ``features`` (the encoder vector) and ``labels`` (eight class ids, 0 NEG,
1 NEU, 2 POS). Pairs compare class names, because each model stores its own class order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.constants import ASPECTS, CLASS_NAMES
from tessera.functions.numeric import logsumexp3
from tessera.operators.models import Model, all_logits, predicted_name, sentiment_logits


def require_servable(model: Model) -> None:
    """Raise unless the model passes head validation (a missing mention head is allowed)."""
    blocking = [p for p in model.problems() if p != "missing_mention_head"]
    if blocking:
        raise ValueError(f"model {model.version} fails head validation: {blocking}")


def prediction_pairs(examples: DataFrame, model: Model) -> DataFrame:
    """One row per (row_id, aspect): the true class name and the model's predicted name."""
    logits = F.col("_logits")
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    per_aspect = F.array(*[
        F.struct(
            F.lit(a).alias("aspect"),
            F.element_at(names, F.col("labels")[i] + 1).alias("label"),
            predicted_name(model, sentiment_logits(model, logits, a), a).alias("prediction"),
        )
        for i, a in enumerate(ASPECTS)
    ])
    scored = examples.select("row_id", "labels", all_logits(model, "features").alias("_logits"))
    return scored.select("row_id", F.inline(per_aspect))


def confusion(pairs: DataFrame) -> DataFrame:
    """Pairs per (aspect, label, prediction) that occur."""
    return pairs.groupBy("aspect", "label", "prediction").agg(F.count(F.lit(1)).alias("pairs"))


def scores(confusion_counts: DataFrame) -> DataFrame:
    """Accuracy and macro-F1 per aspect and pooled (``overall``) from confusion counts.

    Macro-F1 averages ``2·TP / (label count + prediction count)`` over the classes that
    occur as a label or a prediction; the pooled row is computed from all pairs, not as
    the mean of the aspect rows. The confusion table has at most 9 rows per aspect.
    """
    both = confusion_counts.unionByName(confusion_counts.withColumn("aspect", F.lit("overall")))
    roles = both.select(
        "aspect",
        F.explode(F.array(
            F.struct(F.col("label").alias("cls"), F.col("pairs").alias("as_label"), F.lit(0).cast("long").alias("as_pred"),
                     F.when(F.col("label") == F.col("prediction"), F.col("pairs")).otherwise(0).alias("tp")),
            F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("as_label"),
                     F.col("pairs").alias("as_pred"), F.lit(0).cast("long").alias("tp")),
        )).alias("r"),
    ).select("aspect", "r.*")
    per_class = roles.groupBy("aspect", "cls").agg(
        F.sum("tp").alias("tp"), F.sum("as_label").alias("n_label"), F.sum("as_pred").alias("n_pred"))
    return per_class.groupBy("aspect").agg(
        F.sum("n_label").cast("long").alias("pairs"),
        (F.sum("tp") / F.sum("n_label")).alias("accuracy"),
        F.avg(2.0 * F.col("tp") / (F.col("n_label") + F.col("n_pred"))).alias("f1"),
    )


def evaluate(examples: DataFrame, model: Model) -> DataFrame:
    """Nine rows (eight aspects and ``overall``): pairs, accuracy and macro-F1."""
    require_servable(model)
    return scores(confusion(prediction_pairs(examples, model))).select(
        F.lit(model.version).alias("model_version"), "aspect", "pairs", "accuracy", "f1")


def pair_losses(examples: DataFrame, model: Model) -> DataFrame:
    """Cross-entropy of every (row, aspect) pair: ``logsumexp(z) - z[k]`` for the true class."""
    require_servable(model)
    per_aspect = []
    for i, a in enumerate(ASPECTS):
        z = sentiment_logits(model, F.col("_logits"), a)
        ids = F.array(*[F.lit(model.class_of_name(a, n)) for n in CLASS_NAMES])
        k = F.element_at(ids, F.col("labels")[i] + 1)
        per_aspect.append(F.struct(F.lit(a).alias("aspect"), z.alias("z"), k.alias("k")))
    scored = examples.select("row_id", "labels", all_logits(model, "features").alias("_logits"))
    long = scored.select("row_id", F.inline(F.array(*per_aspect)))
    z = F.col("z")
    return long.select(
        "row_id", "aspect",
        (logsumexp3(z[0], z[1], z[2]) - F.element_at(z, F.col("k") + 1)).alias("loss"),
    )


def mean_loss(examples: DataFrame, model: Model) -> DataFrame:
    """One row: the number of pairs and their mean cross-entropy."""
    return pair_losses(examples, model).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("loss").alias("loss"))
