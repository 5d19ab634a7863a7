"""Sentiment heads: loading a model version, scoring, validation and the version registry.

A model version is a set of linear heads over a frozen encoder vector of width 32: per
aspect, three ``sentiment`` rows (one per ``class_id``, each naming its class) and one
``mention`` row. The logit of class ``k`` for aspect ``a`` is ``weights · vec + bias``.
Models store their own class order, so predictions are compared by class name.

A model is a few hundred numbers; loading it collects only its own head rows. Scoring is a
projection: one matrix product gives the logits of all heads for a whole Arrow batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.constants import ASPECTS, CLASS_NAMES, VECTOR_WIDTH

HEAD_COLUMNS = ["model_version", "created_at", "head", "aspect", "class_id", "class_name", "weights", "bias"]


@dataclass
class Head:
    weights: list[float]
    bias: float

    @property
    def valid(self) -> bool:
        return self.weights is not None and len(self.weights) == VECTOR_WIDTH


@dataclass
class Model:
    """One model version's heads, keyed by aspect (and class id for sentiment heads)."""

    version: str
    sentiment: dict[str, dict[int, tuple[str, Head]]] = field(default_factory=dict)
    mention: dict[str, Head] = field(default_factory=dict)

    def sentiment_ok(self, aspect: str) -> bool:
        rows = self.sentiment.get(aspect, {})
        return set(rows) == {0, 1, 2} and all(h.valid for _, h in rows.values())

    def problems(self) -> list[str]:
        """The failed head checks, as :func:`shape_problems` lists them for stored heads."""
        found = set()
        mappings = set()
        for a in ASPECTS:
            rows = self.sentiment.get(a, {})
            if set(rows) != {0, 1, 2}:
                found.add("missing_sentiment_row")
            names = sorted(str(n) for n, _ in rows.values())
            if names != sorted(CLASS_NAMES):
                found.add("class_names")
            mappings.add(tuple(sorted((k, str(n)) for k, (n, _) in rows.items())))
            if any(not h.valid for _, h in rows.values()):
                found.add("weights_length")
            if a not in self.mention:
                found.add("missing_mention_head")
            elif not self.mention[a].valid:
                found.add("weights_length")
        if len(mappings) > 1:
            found.add("class_names")
        return sorted(found)

    def class_name(self, aspect: str, class_id: int) -> str:
        return self.sentiment[aspect][class_id][0]

    def class_of_name(self, aspect: str, name: str) -> int | None:
        for cid, (n, _) in self.sentiment.get(aspect, {}).items():
            if n == name:
                return cid
        return None

    def to_rows(self) -> list[tuple]:
        out = []
        for a, rows in self.sentiment.items():
            for cid, (name, h) in sorted(rows.items()):
                out.append((self.version, "sentiment", a, cid, name, list(h.weights), float(h.bias)))
        for a, h in self.mention.items():
            out.append((self.version, "mention", a, None, None, list(h.weights), float(h.bias)))
        return out


def load_model(heads: DataFrame, version: str) -> Model:
    """Collect one version's head rows (at most a few dozen) into a :class:`Model`."""
    rows = (
        heads.where(F.col("model_version") == version)
        .select("head", "aspect", "class_id", "class_name", "weights", "bias")
        .dropDuplicates(["head", "aspect", "class_id"])
        .collect()
    )
    if not rows:
        raise LookupError(f"model version {version!r} has no heads")
    model = Model(version)
    for r in rows:
        head = Head(list(r["weights"]) if r["weights"] is not None else None, r["bias"])
        if r["head"] == "sentiment":
            model.sentiment.setdefault(r["aspect"], {})[r["class_id"]] = (r["class_name"], head)
        elif r["head"] == "mention":
            model.mention[r["aspect"]] = head
    return model


# --------------------------------------------------------------------------- scoring


def all_logits(model: Model, vec: Column | str) -> Column:
    """The logits of all heads as one array: three for each aspect in class-id order, then the mention heads.

    Null where the vector is null, too short, too long or has a missing number. Compute it in a
    step of its own: Spark would repeat it wherever it is used.
    """
    heads = [model.sentiment[a][k][1] if model.sentiment_ok(a) else None for a in ASPECTS for k in (0, 1, 2)]
    heads += [h if (h := model.mention.get(a)) is not None and h.valid else None for a in ASPECTS]
    weights = np.array([h.weights if h else np.zeros(VECTOR_WIDTH) for h in heads], float).T
    bias = np.array([h.bias if h else 0.0 for h in heads], float)

    def score(vectors: pa.Array) -> pa.Array:
        lists = vectors.to_numpy(zero_copy_only=False)
        good = np.array([v is not None and len(v) == VECTOR_WIDTH for v in lists], bool)
        x = np.array([np.asarray(v, float) for v in lists[good]]).reshape(-1, VECTOR_WIDTH)
        good[good] = ~np.isnan(x).any(axis=1)
        logits = x[~np.isnan(x).any(axis=1)] @ weights + bias
        offsets = np.append(0, np.cumsum(good * len(heads))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, logits.ravel(), mask=pa.array(~good))

    return F.arrow_udf(score, "array<double>").asNondeterministic()(vec)


def sentiment_logits(model: Model, logits: Column, aspect: str) -> Column:
    """The three sentiment logits of ``aspect`` among :func:`all_logits`; null if the heads are bad."""
    if not model.sentiment_ok(aspect):
        return F.lit(None).cast("array<double>")
    return F.slice(logits, 3 * ASPECTS.index(aspect) + 1, 3)


def mention_logit(model: Model, logits: Column, aspect: str) -> Column:
    head = model.mention.get(aspect)
    if head is None or not head.valid:
        return F.lit(None).cast("double")
    return F.get(logits, F.lit(3 * len(ASPECTS) + ASPECTS.index(aspect)))


def predicted_class(logits: Column) -> Column:
    """Class id of the largest of three logits, the smallest id winning ties."""
    z0, z1, z2 = logits[0], logits[1], logits[2]
    return (
        F.when(logits.isNull(), F.lit(None).cast("int"))
        .when((z0 >= z1) & (z0 >= z2), F.lit(0))
        .when(z1 >= z2, F.lit(1))
        .otherwise(F.lit(2))
    )


def predicted_name(model: Model, logits: Column, aspect: str) -> Column:
    """Class name of the predicted class for ``aspect``; null when the heads are bad."""
    if not model.sentiment_ok(aspect):
        return F.lit(None).cast("string")
    names = F.array(*[F.lit(model.class_name(aspect, k)) for k in (0, 1, 2)])
    return F.element_at(names, predicted_class(logits) + 1)


def label_reviews(vectors: DataFrame, model: Model, vec_col: str = "vec", keep: list[str] | None = None) -> DataFrame:
    """One sentiment name per aspect for every row, from the model's sentiment heads.

    The mention head plays no part: every aspect is labelled.
    """
    keep = keep or ["row_id"]
    scored = vectors.select(*keep, all_logits(model, vec_col).alias("_logits"))
    return scored.select(
        *keep, F.lit(model.version).alias("model_version"),
        *[predicted_name(model, sentiment_logits(model, F.col("_logits"), a), a).alias(a) for a in ASPECTS],
    )


def aspect_logits(vectors: DataFrame, model: Model) -> DataFrame:
    """One row per (row_id, aspect): three sentiment logits and the mention logit."""
    logits = F.col("_logits")
    per_aspect = F.array(*[
        F.struct(F.lit(a).alias("aspect"), sentiment_logits(model, logits, a).alias("sentiment_logits"),
                 mention_logit(model, logits, a).alias("mention_logit"))
        for a in ASPECTS
    ])
    scored = vectors.where(F.size("vec") == VECTOR_WIDTH).select("row_id", all_logits(model, "vec").alias("_logits"))
    return scored.select("row_id", F.inline(per_aspect))


# --------------------------------------------------------------------------- validation


def shape_problems(heads: DataFrame) -> DataFrame:
    """Per model version, the sorted list of failed head checks and whether it may serve.

    Checks: ``missing_sentiment_row`` (an aspect lacks, or repeats, the row of class 0, 1
    or 2), ``class_names`` (an aspect's names are not NEG, NEU and POS once each, or the
    id-to-name mapping differs between aspects), ``weights_length`` (a weights array not
    of length 32) and ``missing_mention_head``. Only the last one still allows serving.
    """
    versions = heads.select("model_version").distinct()
    grid = versions.select("model_version", F.explode(F.array(*[F.lit(a) for a in ASPECTS])).alias("aspect"))
    sent = heads.where(F.col("head") == "sentiment")
    per_aspect = sent.groupBy("model_version", "aspect").agg(
        *[F.count_if(F.col("class_id") == k).alias(f"n{k}") for k in (0, 1, 2)],
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("class_name")).alias("names"),
        F.sort_array(F.collect_list(F.struct("class_id", "class_name"))).alias("mapping"),
    )
    mention = heads.where(F.col("head") == "mention").groupBy("model_version", "aspect").agg(
        F.count(F.lit(1)).alias("mentions"))
    checked = grid.join(per_aspect, ["model_version", "aspect"], "left").join(mention, ["model_version", "aspect"], "left")
    bad_rows = ~((F.coalesce("n0", F.lit(0)) == 1) & (F.coalesce("n1", F.lit(0)) == 1)
                 & (F.coalesce("n2", F.lit(0)) == 1) & (F.coalesce("n", F.lit(0)) == 3))
    bad_names = F.coalesce(F.col("names"), F.array().cast("array<string>")) != F.array(*[F.lit(n) for n in CLASS_NAMES])
    per_version = checked.groupBy("model_version").agg(
        F.max(bad_rows.cast("int")).alias("missing_sentiment_row"),
        F.max(bad_names.cast("int")).alias("bad_names"),
        F.count_distinct("mapping").alias("mappings"),
        F.max(F.col("mentions").isNull().cast("int")).alias("missing_mention_head"),
    )
    widths = heads.groupBy("model_version").agg(
        F.max((F.coalesce(F.size("weights"), F.lit(-1)) != VECTOR_WIDTH).cast("int")).alias("weights_length"))
    both = per_version.join(widths, "model_version")
    problems = F.array_compact(F.array(
        F.when((F.col("bad_names") == 1) | (F.col("mappings") > 1), F.lit("class_names")),
        F.when(F.col("missing_mention_head") == 1, F.lit("missing_mention_head")),
        F.when(F.col("missing_sentiment_row") == 1, F.lit("missing_sentiment_row")),
        F.when(F.col("weights_length") == 1, F.lit("weights_length")),
    ))
    return both.select(
        "model_version",
        F.forall(problems, lambda p: p == F.lit("missing_mention_head")).alias("ok"),
        F.sort_array(problems).alias("problems"),
    )


# --------------------------------------------------------------------------- registry


def first_version(heads: DataFrame) -> DataFrame:
    """The version with the earliest ``created_at``: the first champion."""
    return heads.groupBy().agg(F.min_by("model_version", F.struct("created_at", "model_version")).alias("model_version"))


def champion(heads: DataFrame, log: DataFrame) -> DataFrame:
    """One row: the serving version, since when (promotion timestamp) and promotions so far."""
    promoted = log.where(F.col("status") == "UPDATED").agg(
        F.max_by("model_version", "timestamp").alias("latest"),
        F.max("timestamp").alias("since"),
        F.count(F.lit(1)).alias("promotions"),
    )
    first = first_version(heads).scalar()
    return promoted.select(
        F.coalesce(F.col("latest"), first).alias("model_version"),
        F.col("since"),
        F.col("promotions").cast("long").alias("promotions"),
    )


def champion_version(heads: DataFrame, log: DataFrame) -> str:
    return champion(heads, log).first()["model_version"]


def pending(heads: DataFrame, log: DataFrame) -> DataFrame:
    """Versions no decision names yet, the first champion excepted."""
    versions = heads.groupBy("model_version").agg(F.min("created_at").alias("created_at"))
    named = log.select("model_version").distinct()
    first = first_version(heads)
    return (
        versions.join(named, "model_version", "left_anti")
        .join(first, "model_version", "left_anti")
    )


def version_table(heads: DataFrame, log: DataFrame) -> DataFrame:
    """Every version with its role, promotion sequence and backup location."""
    versions = heads.groupBy("model_version").agg(F.min("created_at").alias("created_at"))
    first = first_version(heads).select("model_version", F.lit(0).alias("seq0"))
    updates = log.where(F.col("status") == "UPDATED").select(
        "model_version", "backup_path",
        F.row_number().over(Window.orderBy("timestamp", "model_version")).alias("k"),
    )
    seqs = updates.select("model_version", F.col("k").alias("seqk"))
    backups = updates.select((F.col("k") - 1).alias("seq"), F.col("backup_path").alias("replaced_backup"))
    rejected = log.where(F.col("status") == "SKIPPED_WORSE").select("model_version").distinct() \
        .withColumn("rejected", F.lit(True))
    champ = champion(heads, log).select("model_version").scalar()
    waiting = pending(heads, log).select("model_version", F.lit(True).alias("pending"))
    t = (
        versions.join(first, "model_version", "left")
        .join(seqs, "model_version", "left")
        .withColumn("seq", F.coalesce("seqk", "seq0").cast("int"))
        .join(rejected, "model_version", "left")
        .join(waiting, "model_version", "left")
        .join(backups, "seq", "left")
        .withColumn("champion", champ)
    )
    role = (
        F.when(F.col("model_version") == F.col("champion"), F.lit("champion"))
        .when(F.col("seq").isNotNull(), F.lit("retired"))
        .when(F.col("rejected"), F.lit("rejected"))
        .when(F.col("pending"), F.lit("pending"))
    )
    return t.select(
        "model_version", "created_at", role.alias("role"), "seq",
        F.when(F.col("seq").isNotNull() & (F.col("model_version") != F.col("champion")),
               F.col("replaced_backup")).alias("backup_path"),
    )


def heads_frame(spark: SparkSession, model: Model, created_at: Column | None = None) -> DataFrame:
    """A model's heads as rows of the head table."""
    df = spark.createDataFrame(
        model.to_rows(),
        "model_version string, head string, aspect string, class_id int, class_name string, "
        "weights array<double>, bias double",
    )
    return df.withColumn("created_at", created_at if created_at is not None else F.current_timestamp()) \
        .select(*HEAD_COLUMNS)
