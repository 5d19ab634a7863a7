"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, and its result is written before
the next one starts: a failed run can be taken up at the last stage that ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, near_duplicates, packing, quality, secrets
from tessera.session import written
from tessera.sources.tables import read_table


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, and the whole row as ``document``, so that no other column's name can clash."""
    return docs.select(F.struct("*").alias("document"), *columns)


def restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with new values for some. A new text brings its length."""
    if "text" in changed:
        changed["n_chars"] = F.char_length(changed["text"]).cast("bigint")
    return rows.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents by the quality rules, and take lines out that recur throughout a host."""
    judged = quality.judge_documents(carried(docs, "text", "source"))
    return restored(judged.where("quality.kept"), docs, text=F.col("quality.clean_text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents in none of the labelled languages; those without a label get the predicted one."""
    model = language.train(docs.where(~language.held_out()))
    found = language.identify(carried(docs, "text"), model).where("language.accepted")
    return restored(found, docs, lang=F.coalesce(F.col("document.lang"), F.col("language.lang")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles keep the one with the smallest doc_id.

    Documents without doc_id stay.
    """
    members = written(near_duplicates.near_duplicates(docs, n=5, percent=80).select("doc_id", "component_id"), "near-duplicates")
    ids = members.where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    ids = ids.withColumnRenamed("doc_id", "member")
    kept = docs.hint("merge").join(ids, docs["doc_id"] == ids["member"], "left").where(
        ids["first"].isNull() | (ids["first"] == ids["member"]))
    if not ids.where("rows > 1").isEmpty():
        once = F.coalesce(ids["member"], F.monotonically_increasing_id())
        kept = kept.withColumns({"_null": ids["member"].isNull(), "_once": once}).dropDuplicates(["_null", "_once"])
    return kept.select(*(docs[c] for c in docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark."""
    found = secrets.find_secrets(carried(docs, "text"), secrets.train(docs))
    return restored(found, docs, text=secrets.redacted(F.col("text"), F.col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(packing.token_counts(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``: where each document is in the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
