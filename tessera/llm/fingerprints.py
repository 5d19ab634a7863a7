"""Fingerprints of documents that tell which paragraphs differ: invertible Bloom lookup tables.

A text is the set of its paragraphs, long ones cut at sentence ends, each as a 64-bit digest
that checks itself. A sketch adds every digest to one cell in each of three tables; a cell has
a count and the exclusive or of its digests. The difference of two sketches holds only what
the texts do not share. A cell with a single digest gives it away, which is then taken out of
its other cells, and so on. If digests remain that no cell holds alone, the comparison is
repeated with larger sketches.

All of it is made of Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.neighbours import with_next
from tessera.sources.tables import read_table

#: A line, or a part of it that has 40 characters and ends with a sentence.
PARAGRAPH = r"[^\n]{40,}?[.!?]+(?=\s|$)|[^\n]+"
TABLES = 3
#: Cells of each table: of a fingerprint, and of the sketches that a comparison tries one after the other.
CELLS = 8
LARGER = (8, 32, 256)
#: Digests in a section of a larger comparison.
SECTION = 12

CHECK_BITS = 20
CELL = "struct<n: int, key: bigint>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def checked(key: Column) -> Column:
    """A digest: the upper bits of ``key``, and a check computed from them."""
    upper = F.shiftright(key, CHECK_BITS)
    return F.shiftleft(upper, CHECK_BITS).bitwiseOR(F.xxhash64(upper).bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def digests(text: Column) -> Column:
    """The digests of a text's different paragraphs; none for a null or empty text."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: checked(F.xxhash64(p))))


def cell_in(key: Column, table: int, cells: int) -> Column:
    """Number of the cell that holds ``key`` in a table, counted over all tables."""
    bits = F.shiftrightunsigned(key, CHECK_BITS + 12 * table).bitwiseAND(F.lit(cells - 1))
    return bits.cast("int") + table * cells


def sketch(keys: Column, cells: int) -> Column:
    """The cells of all tables, one after the other."""
    def table(number: int) -> Column:
        return F.transform(F.sequence(F.lit(number * cells), F.lit((number + 1) * cells - 1)), lambda at: F.aggregate(
            F.filter(keys, lambda k: cell_in(k, number, cells) == at), F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key")),
            lambda cell, k: F.struct((cell.n + 1).alias("n"), cell.key.bitwiseXOR(k).alias("key"))))

    return F.concat(*map(table, range(TABLES)))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct((x.n - y.n).alias("n"), x.key.bitwiseXOR(y.key).alias("key")))


def peel(difference: Column, cells: int, rounds: int = 12) -> Column:
    """The digests in a difference of two sketches, as cells with count 1 or -1; null if some cannot be told apart."""
    def single(all_cells: Column) -> Column:
        return F.array_distinct(F.filter(all_cells, lambda c: (F.abs(c.n) == 1) & (checked(c.key) == c.key)))

    def holds(key: Column, at: Column) -> Column:
        return F.when(at < cells, cell_in(key, 0, cells)).when(at < 2 * cells, cell_in(key, 1, cells)).otherwise(
            cell_in(key, 2, cells)) == at

    def taken(state: Column) -> Column:
        rest = F.transform(state.cells, lambda c, at: F.aggregate(
            F.filter(state.single, lambda s: holds(s.key, at)), c,
            lambda cell, s: F.struct((cell.n - s.n).alias("n"), cell.key.bitwiseXOR(s.key).alias("key"))))
        return let(rest, lambda r: F.struct(r.alias("cells"), single(r).alias("single"),
                                            F.concat(state.found, state.single).alias("found")))

    start = let(difference, lambda d: F.struct(d.alias("cells"), single(d).alias("single"),
                                               F.array().cast(f"array<{CELL}>").alias("found")))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), start, lambda s, _: F.when(F.size(s.single) == 0, s).otherwise(taken(s)),
        # A mixture that passes for a digest by chance is taken out and put back, so it is found twice.
        lambda s: F.when(~F.exists(s.cells, lambda c: (c.n != 0) | (c.key != 0))
                         & (F.size(F.array_distinct(s.found.key)) == F.size(s.found)), s.found))


def sections(a: Column, b: Column) -> Column:
    """Both sets dealt into sections of about ``SECTION`` digests, in two steps so that the work stays low for long texts."""
    side = F.ceil(F.sqrt((F.size(a) + F.size(b)) / SECTION)).cast("bigint")
    numbers = F.sequence(F.lit(0).cast("bigint"), F.greatest(side, F.lit(1).cast("bigint")) - 1)

    def part(keys: Column, number: Column, shift: int) -> Column:
        return F.filter(keys, lambda k: F.pmod(F.shiftrightunsigned(F.xxhash64(k), shift), side) == number)

    def both(x: Column, y: Column, number: Column, shift: int) -> Column:
        return F.struct(part(x, number, shift).alias("a"), part(y, number, shift).alias("b"))

    return F.flatten(F.transform(F.transform(numbers, lambda i: both(a, b, i, 0)),
                                 lambda s: F.transform(numbers, lambda i: both(s.a, s.b, i, 32))))


def difference(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Digests that only one of two sets holds: cells with count 1 for ``a`` and -1 for ``b``.

    The fingerprints are tried first. If they hold too much, the sets are compared in sections,
    each with larger sketches until one can be peeled. What even the largest cannot tell apart
    (less than one section in a million) is compared digest by digest.
    """
    def one_sided(x: Column, y: Column, n: int) -> Column:
        return F.transform(F.array_except(x, y), lambda k: F.struct(F.lit(n).alias("n"), k.alias("key")))

    def compared(s: Column) -> Column:
        tries = [peel(subtract(sketch(s.a, m), sketch(s.b, m)), m) for m in LARGER]
        return F.coalesce(*tries, F.concat(one_sided(s.a, s.b, 1), one_sided(s.b, s.a, -1)))

    return F.coalesce(peel(subtract(sketch_a, sketch_b), CELLS), F.flatten(F.transform(sections(a, b), compared)))


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Share of the paragraphs of two texts that both have; 1 for two texts without any."""
    every = F.size(a) + F.size(b)
    return F.when(every == 0, 1.0).otherwise((every - F.size(differing)) / (every + F.size(differing)))


def as_text(cells: Column) -> Column:
    """A sketch as text: count and digest of every cell."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", c.n, F.hex(c.key))), ",")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose second half is replaced by the start of the next document.

    Documents follow each other by descending doc_id, the first after the last.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    docs = with_next(docs.withColumn("keys", digests(F.col("text"))), "doc_id", "text", "keys")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    none = F.array().cast("array<bigint>")
    rows = docs.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "keys",
                       F.coalesce("next_keys", none).alias("next_keys"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "keys", "next_keys",
                       digests(F.col("edited")).alias("edited_keys"))
    rows = rows.select("*", *(sketch(F.col(f"{p}keys"), CELLS).alias(f"{p}sketch") for p in ("", "edited_", "next_")))

    def near(other: str) -> Column:
        a, b = F.col("keys"), F.col(f"{other}_keys")
        return likeness(a, b, F.col(f"{other}_difference"))

    rows = rows.select("*", *(difference(F.col("keys"), F.col(f"{o}_keys"), F.col("sketch"), F.col(f"{o}_sketch"))
                              .alias(f"{o}_difference") for o in ("edited", "next")))
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
                       as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       near("edited").alias("near_edited"), near("next").alias("near_next"))
