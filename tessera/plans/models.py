"""Model jobs: scoring review vectors, validating heads, the version registry and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.constants import SEED, TRAIN_SAMPLE_RATE, VECTOR_WIDTH
from tessera.functions.numeric import softmax3
from tessera.operators import datasets as ds
from tessera.operators import metrics as mt
from tessera.operators import models as md
from tessera.plans.datasets import PREPARED_DATASET_SQL as _PREPARED
from tessera.plans.datasets import labelled
from tessera.session import run_folder
from tessera.sources import stored_tables
from tessera.sources.tables import read_table


METRICS = (T.StructType().add("model_version", "string").add("aspect", "string").add("pairs", "long")
           .add("accuracy", "double").add("f1", "double").add("dataset", "string"))


def heads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_heads", *md.HEAD_COLUMNS)


def promotion_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "promotion_log")


def resolve_version(spark: SparkSession, folder: str, model_version: str | None) -> str:
    """The given version, or the serving champion when none is given."""
    if model_version:
        return model_version
    return md.champion_version(heads(spark, folder), promotion_log(spark, folder))


def load(spark: SparkSession, folder: str, model_version: str | None = None) -> md.Model:
    return md.load_model(heads(spark, folder), resolve_version(spark, folder, model_version))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_vectors", "row_id", "vec")


def aspect_logits(spark: SparkSession, folder: str, model_version: str | None = None) -> DataFrame:
    """Sentiment and mention logits of every review vector, per aspect."""
    return md.aspect_logits(_vectors(spark, folder), load(spark, folder, model_version))


def aspect_probabilities(spark: SparkSession, folder: str, model_version: str | None = None) -> DataFrame:
    """Softmax class probabilities and the predicted class id per review and aspect."""
    logits = aspect_logits(spark, folder, model_version).where(F.col("sentiment_logits").isNotNull())
    return logits.select(
        "row_id", "aspect", softmax3(F.col("sentiment_logits")).alias("probs"),
        md.predicted_class(F.col("sentiment_logits")).alias("predicted"),
    )


def review_labelling(spark: SparkSession, folder: str, model_version: str | None = None) -> DataFrame:
    """One sentiment per aspect for every labelled review with a full-width vector."""
    vectors = _vectors(spark, folder).where(F.size("vec") == VECTOR_WIDTH)
    return md.label_reviews(vectors, load(spark, folder, model_version))


def model_shape_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Head checks of every stored model version."""
    return md.shape_problems(heads(spark, folder))


def champion_version(spark: SparkSession, folder: str) -> DataFrame:
    """The version serving now, since when, and the number of promotions."""
    return md.champion(heads(spark, folder), promotion_log(spark, folder))


def pending_challengers(spark: SparkSession, folder: str) -> DataFrame:
    """Versions awaiting evaluation and a decision."""
    return md.pending(heads(spark, folder), promotion_log(spark, folder))


def model_version_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every version with its role, promotion sequence and backup location."""
    return md.version_table(heads(spark, folder), promotion_log(spark, folder))


def examples(spark: SparkSession, folder: str, split: str | None = None,
             rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Model-ready examples of one split (or both); the validation split needs no sample."""
    prepared = ds.prepare(labelled(spark, folder), rate, seed, splits=(split,) if split else ("train", "val"))
    return ds.examples(prepared, _vectors(spark, folder))


def prediction_label_alignment(spark: SparkSession, folder: str, model_version: str | None = None) -> DataFrame:
    """True and predicted class names of every validation review and aspect."""
    return mt.prediction_pairs(examples(spark, folder, "val"), load(spark, folder, model_version))


def aspect_confusion_counts(spark: SparkSession, folder: str, model_version: str | None = None) -> DataFrame:
    """Confusion counts of a model on the validation split."""
    return mt.confusion(prediction_label_alignment(spark, folder, model_version))


def dataset_fingerprint(examples_df: DataFrame) -> str:
    """Order-independent fingerprint of a set of examples: row count and summed row hashes."""
    row = examples_df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("row_id", "features", "labels").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def evaluate_stored(spark: SparkSession, val_examples: DataFrame, model: md.Model, store: str | None = None,
                    fingerprint: str | None = None) -> DataFrame:
    """Model metrics on a validation set, scored once per model version and dataset.

    Metrics are kept below ``store`` (default: a new folder in the checkpoint root, as version
    names are unique within one registry only)
    keyed by version and dataset fingerprint; a second call with the same pair reads them
    back instead of scoring again. Pass ``fingerprint`` when scoring several models on
    one snapshot.
    """
    mt.require_servable(model)
    store = store or run_folder(spark, "metrics")
    fingerprint = fingerprint or dataset_fingerprint(val_examples)
    of_model = (F.col("model_version") == model.version) & (F.col("dataset") == fingerprint)

    def stored() -> DataFrame:
        return stored_tables.read(spark, store, METRICS).where(of_model).drop("dataset")

    if stored().isEmpty():
        scored = mt.evaluate(val_examples, model).drop("model_version").coalesce(1)
        stored_tables.write_batch(scored, store, model_version=model.version, dataset=fingerprint)
    return stored()


def model_evaluation(spark: SparkSession, folder: str, model_version: str | None = None, store: str | None = None) -> DataFrame:
    """Accuracy and macro-F1 per aspect and overall on the validation split.

    With a ``store``, metrics that it holds for the same model and validation set are not computed again.
    """
    return evaluate_stored(spark, examples(spark, folder, "val"), load(spark, folder, model_version), store)


def multi_aspect_loss(spark: SparkSession, folder: str, model_version: str | None = None,
                      split: str = "train") -> DataFrame:
    """Mean cross-entropy of a model over every review and aspect of a split."""
    model = load(spark, folder, model_version)
    ex = examples(spark, folder, split)
    if ex.limit(1).count() == 0:
        raise ValueError(f"split {split!r} has no examples")
    return mt.mean_loss(ex, model).select(
        F.lit(model.version).alias("model_version"), F.lit(split).alias("split"), "pairs", "loss")


# --------------------------------------------------------------------------- SQL statements
# What the jobs above return, written as SQL over the tables (one view per table name);
# the test suite runs them with DuckDB and compares.

SERVING_CHAMPION_SQL = """
WITH promoted AS (SELECT * FROM promotion_log WHERE status = 'UPDATED'),
first_model AS (SELECT model_version FROM model_heads ORDER BY created_at, model_version LIMIT 1)
SELECT coalesce((SELECT model_version FROM promoted ORDER BY timestamp DESC LIMIT 1),
                (SELECT model_version FROM first_model)) AS model_version,
       (SELECT max(timestamp) FROM promoted) AS since,
       (SELECT count(*) FROM promoted)::BIGINT AS promotions
"""

UNDECIDED_VERSIONS_SQL = """
SELECT model_version, min(created_at) AS created_at FROM model_heads
WHERE model_version NOT IN (SELECT model_version FROM promotion_log)
  AND model_version <> (SELECT model_version FROM model_heads ORDER BY created_at, model_version LIMIT 1)
GROUP BY model_version
"""

# The serving champion's heads and scores in SQL (per-aspect rows come from unnest).
_ASPECT_LIST = "['price', 'shipping', 'outlook', 'quality', 'size', 'shop_service', 'general', 'others']"
_SERVING = """SELECT coalesce((SELECT model_version FROM promoted ORDER BY timestamp DESC LIMIT 1),
                          (SELECT model_version FROM model_heads ORDER BY created_at, model_version LIMIT 1))
                 AS model_version"""
_LATEST_PENDING = """SELECT model_version FROM model_heads
  WHERE model_version NOT IN (SELECT model_version FROM promotion_log)
    AND model_version <> (SELECT model_version FROM model_heads ORDER BY created_at, model_version LIMIT 1)
  GROUP BY model_version ORDER BY min(created_at) DESC, model_version DESC LIMIT 1"""
_MODEL_SCORES = f"""
promoted AS (SELECT * FROM promotion_log WHERE status = 'UPDATED'),
champ AS ({{model}}),
heads AS (SELECT DISTINCT head, aspect, class_id, class_name, weights, bias FROM model_heads
          WHERE model_version = (SELECT model_version FROM champ)),
sent AS (SELECT * FROM heads WHERE head = 'sentiment'),
good AS (SELECT aspect FROM sent GROUP BY aspect
         HAVING count(*) = 3 AND count(DISTINCT class_id) = 3 AND min(class_id) = 0 AND max(class_id) = 2
            AND bool_and(len(weights) = 32)),
mention AS (SELECT aspect, weights, bias FROM heads WHERE head = 'mention'),
vecs AS (SELECT row_id, CAST(vec AS DOUBLE[]) AS vec FROM review_vectors WHERE len(vec) = 32),
z AS (SELECT v.row_id, s.aspect, s.class_id, s.class_name, list_dot_product(v.vec, s.weights) + s.bias AS z
      FROM vecs v JOIN sent s ON len(v.vec) = len(s.weights) WHERE s.aspect IN (SELECT aspect FROM good)),
best AS (SELECT row_id, aspect, first(class_name ORDER BY z DESC, class_id) AS label FROM z GROUP BY row_id, aspect)"""
_CHAMPION_SCORES = _MODEL_SCORES.replace("{model}", _SERVING)

CHAMPION_LOGITS_SQL = f"""
WITH {_CHAMPION_SCORES},
grid AS (SELECT row_id, vec, unnest({_ASPECT_LIST}) AS aspect FROM vecs),
zl AS (SELECT row_id, aspect, list(z ORDER BY class_id) AS zs FROM z GROUP BY row_id, aspect)
SELECT g.row_id, g.aspect, zl.zs AS sentiment_logits,
  CASE WHEN len(m.weights) = 32 THEN list_dot_product(g.vec, m.weights) + m.bias END AS mention_logit
FROM grid g LEFT JOIN zl ON g.row_id = zl.row_id AND g.aspect = zl.aspect
LEFT JOIN mention m ON g.aspect = m.aspect
"""

CHAMPION_LABELS_SQL = f"""
WITH {_CHAMPION_SCORES}
SELECT v.row_id, (SELECT model_version FROM champ) AS model_version,
""" + ",\n".join(
    f"  max(CASE WHEN b.aspect = '{a}' THEN b.label END) AS {a}"
    for a in ["price", "shipping", "outlook", "quality", "size", "shop_service", "general", "others"]
) + """
FROM vecs v LEFT JOIN best b ON v.row_id = b.row_id GROUP BY v.row_id
"""

_VALIDATION_PAIRS = (
    "val AS (SELECT * FROM ({prepared}) WHERE split = 'val'), "
    "val_long AS (SELECT row_id, unnest(" + _ASPECT_LIST + ") AS aspect, "
    "unnest([price, shipping, outlook, quality, size, shop_service, general, others]) AS cls FROM val), "
    "pairs AS (SELECT l.row_id, l.aspect, ['NEG', 'NEU', 'POS'][l.cls + 1] AS label, b.label AS prediction "
    "FROM val_long l JOIN vecs v ON l.row_id = v.row_id LEFT JOIN best b ON l.row_id = b.row_id AND l.aspect = b.aspect)"
)


def _with_pairs(prepared_sql: str) -> str:
    return f"WITH {_CHAMPION_SCORES}, " + _VALIDATION_PAIRS.format(prepared=prepared_sql)


CHAMPION_VALIDATION_PAIRS_SQL = _with_pairs(_PREPARED) + " SELECT * FROM pairs"

CHAMPION_CONFUSION_SQL = _with_pairs(_PREPARED) + (
    " SELECT aspect, label, prediction, count(*)::BIGINT AS pairs FROM pairs GROUP BY aspect, label, prediction")

_EVALUATION_TAIL = """,
grouped AS (SELECT aspect, label, prediction FROM pairs
            UNION ALL SELECT 'overall', label, prediction FROM pairs),
classes AS (SELECT aspect, label AS cls FROM grouped UNION SELECT aspect, prediction FROM grouped),
per_class AS (
  SELECT c.aspect, c.cls,
    (SELECT count(*) FROM grouped g WHERE g.aspect = c.aspect AND g.label = c.cls AND g.prediction = c.cls) AS tp,
    (SELECT count(*) FROM grouped g WHERE g.aspect = c.aspect AND g.label = c.cls) AS n_label,
    (SELECT count(*) FROM grouped g WHERE g.aspect = c.aspect AND g.prediction = c.cls) AS n_pred
  FROM classes c)
SELECT (SELECT model_version FROM champ) AS model_version, p.aspect,
  (SELECT count(*) FROM grouped g WHERE g.aspect = p.aspect)::BIGINT AS pairs,
  (SELECT count(*) FROM grouped g WHERE g.aspect = p.aspect AND g.label = g.prediction)
    / (SELECT count(*) FROM grouped g WHERE g.aspect = p.aspect) AS accuracy,
  avg(2.0 * tp / (n_label + n_pred)) AS f1
FROM per_class p GROUP BY p.aspect
"""

CHAMPION_EVALUATION_SQL = _with_pairs(_PREPARED) + _EVALUATION_TAIL


def _evaluation_of(model_sql: str) -> str:
    scores = _MODEL_SCORES.replace("{model}", model_sql)
    return f"WITH {scores}, " + _VALIDATION_PAIRS.format(prepared=_PREPARED) + _EVALUATION_TAIL


CHAMPION_AND_CHALLENGER_F1_SQL = f"""
WITH old AS ({_evaluation_of(_SERVING)}),
new AS ({_evaluation_of(_LATEST_PENDING)})
SELECT n.aspect, coalesce(o.f1, 0.0) AS old_f1, n.f1 AS new_f1, n.f1 - coalesce(o.f1, 0.0) AS improvement
FROM new n LEFT JOIN old o ON n.aspect = o.aspect
"""

_LOG_SUM_EXP = """
zm AS (SELECT row_id, aspect, max(z) AS m FROM z GROUP BY row_id, aspect),
zs AS (SELECT z.row_id, z.aspect, zm.m, sum(exp(z.z - zm.m)) AS s
       FROM z JOIN zm ON z.row_id = zm.row_id AND z.aspect = zm.aspect GROUP BY z.row_id, z.aspect, zm.m)"""

CHAMPION_PROBABILITIES_SQL = f"""
WITH {_CHAMPION_SCORES}, {_LOG_SUM_EXP}
SELECT z.row_id, z.aspect, list(exp(z.z - zs.m) / zs.s ORDER BY z.class_id) AS probs,
  CAST(first(z.class_id ORDER BY z.z DESC, z.class_id) AS INTEGER) AS predicted
FROM z JOIN zs ON z.row_id = zs.row_id AND z.aspect = zs.aspect GROUP BY z.row_id, z.aspect
"""

CHAMPION_TRAIN_LOSS_SQL = (
    f"WITH {_CHAMPION_SCORES}, {_LOG_SUM_EXP}, "
    f"train AS (SELECT * FROM ({_PREPARED}) WHERE split = 'train'), "
    "train_long AS (SELECT row_id, unnest(" + _ASPECT_LIST + ") AS aspect, "
    "unnest([price, shipping, outlook, quality, size, shop_service, general, others]) AS cls FROM train), "
    "named AS (SELECT l.row_id, l.aspect, ['NEG', 'NEU', 'POS'][l.cls + 1] AS label "
    "FROM train_long l JOIN vecs v ON l.row_id = v.row_id), "
    "losses AS (SELECT zs.m + ln(zs.s) - z.z AS loss FROM named n "
    "JOIN zs ON zs.row_id = n.row_id AND zs.aspect = n.aspect "
    "JOIN z ON z.row_id = n.row_id AND z.aspect = n.aspect AND z.class_name = n.label) "
    "SELECT (SELECT model_version FROM champ) AS model_version, 'train' AS split, count(*)::BIGINT AS pairs, "
    "avg(loss) AS loss FROM losses"
)

HEAD_PROBLEMS_SQL = f"""
WITH versions AS (SELECT DISTINCT model_version FROM model_heads),
grid AS (SELECT model_version, unnest({_ASPECT_LIST}) AS aspect FROM versions),
sent AS (SELECT model_version, aspect, count(*) FILTER (WHERE class_id = 0) AS n0,
           count(*) FILTER (WHERE class_id = 1) AS n1, count(*) FILTER (WHERE class_id = 2) AS n2, count(*) AS n,
           list(class_name ORDER BY class_name) FILTER (WHERE class_name IS NOT NULL) AS names,
           list(struct_pack(class_id := class_id, class_name := class_name) ORDER BY class_id, class_name) AS mapping
         FROM model_heads WHERE head = 'sentiment' GROUP BY model_version, aspect),
mention AS (SELECT model_version, aspect, count(*) AS m FROM model_heads WHERE head = 'mention'
            GROUP BY model_version, aspect),
checked AS (
  SELECT g.model_version,
    coalesce(n0, 0) = 1 AND coalesce(n1, 0) = 1 AND coalesce(n2, 0) = 1 AND coalesce(n, 0) = 3 AS rows_ok,
    coalesce(names, []) = ['NEG', 'NEU', 'POS'] AS names_ok, mapping, m
  FROM grid g LEFT JOIN sent s ON g.model_version = s.model_version AND g.aspect = s.aspect
  LEFT JOIN mention t ON g.model_version = t.model_version AND g.aspect = t.aspect),
per_version AS (SELECT model_version, bool_and(rows_ok) AS rows_ok, bool_and(names_ok) AS names_ok,
                  count(DISTINCT mapping) AS mappings, bool_or(m IS NULL) AS no_mention
                FROM checked GROUP BY model_version),
widths AS (SELECT model_version, bool_or(coalesce(len(weights), -1) <> 32) AS bad_width
           FROM model_heads GROUP BY model_version),
problems AS (
  SELECT p.model_version, list_sort(list_filter([
      CASE WHEN NOT names_ok OR mappings > 1 THEN 'class_names' END,
      CASE WHEN no_mention THEN 'missing_mention_head' END,
      CASE WHEN NOT rows_ok THEN 'missing_sentiment_row' END,
      CASE WHEN bad_width THEN 'weights_length' END], lambda x: x IS NOT NULL)) AS problems
  FROM per_version p JOIN widths w ON p.model_version = w.model_version)
SELECT model_version, len(list_filter(problems, lambda x: x <> 'missing_mention_head')) = 0 AS ok, problems
FROM problems
"""

VERSION_REGISTRY_SQL = """
WITH versions AS (SELECT model_version, min(created_at) AS created_at FROM model_heads GROUP BY model_version),
first_model AS (SELECT model_version FROM model_heads ORDER BY created_at, model_version LIMIT 1),
updates AS (SELECT model_version, backup_path, row_number() OVER (ORDER BY timestamp, model_version) AS k
            FROM promotion_log WHERE status = 'UPDATED'),
champ AS (SELECT coalesce((SELECT model_version FROM updates ORDER BY k DESC LIMIT 1),
                          (SELECT model_version FROM first_model)) AS model_version),
rejected AS (SELECT DISTINCT model_version FROM promotion_log WHERE status = 'SKIPPED_WORSE'),
pending AS (SELECT model_version FROM versions
            WHERE model_version NOT IN (SELECT model_version FROM promotion_log)
              AND model_version NOT IN (SELECT model_version FROM first_model)),
seqs AS (SELECT v.model_version, v.created_at,
           coalesce(u.k, CASE WHEN v.model_version IN (SELECT model_version FROM first_model) THEN 0 END) AS seq
         FROM versions v LEFT JOIN updates u ON v.model_version = u.model_version)
SELECT s.model_version, s.created_at,
  CASE WHEN s.model_version = (SELECT model_version FROM champ) THEN 'champion'
       WHEN s.seq IS NOT NULL THEN 'retired'
       WHEN s.model_version IN (SELECT model_version FROM rejected) THEN 'rejected'
       WHEN s.model_version IN (SELECT model_version FROM pending) THEN 'pending' END AS role,
  CAST(s.seq AS INTEGER) AS seq,
  CASE WHEN s.seq IS NOT NULL AND s.model_version <> (SELECT model_version FROM champ)
       THEN (SELECT backup_path FROM updates u WHERE u.k = s.seq + 1) END AS backup_path
FROM seqs s
"""
