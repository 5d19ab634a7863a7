"""Repair of conversations whose turns were lost, emptied, cut, repeated or given to the wrong speaker.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
Iterative-deepening A* finds the cheapest edits that lead there: a depth-first search that tries edits in a
fixed order and gives up where the cost so far and the least cost still to come exceed a bound. The
bound grows to the next cost that was met until a path fits. What a failed search proves about
a state's remaining cost is kept in a table, so no state is searched in vain twice.

Of a conversation only roles, faults and edits are held in memory; its texts stream past in the order of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WHITE_SPACE = " \t\n\v\f\r"
#: First faults of a turn. A sound turn has fault 0.
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: Costs of edits, by initial: delete, insert, keep, re-role. An incomplete turn that stays costs more.
DELETE, INSERT, KEEP, REROLE = ("D", 2), ("I", 5), ("K", 0), ("R", 1)
TRUNCATED_STAYS = 5
#: Turns that are searched before those in front of them.
STRETCH = 16
#: What may follow the start, a system, a user and an assistant turn, and what it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ENDS = (START, ASSISTANT)
SPEAKERS = ("user", "user", "assistant", "user")
LEGAL = {"su", "ua", "au"}
SUMMARY = T.StructType([T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")])
EDITS = (T.StructType().add("conv_id", "long").add("position", "integer").add("edit", "string").add("turn", "long")
         .add("role", "string").add("text", "string").add("summary", SUMMARY))
REPORT = T.StructType([T.StructField("conv_id", T.LongType()), *SUMMARY, T.StructField("audit", T.StringType()),
                       T.StructField("repaired_sha256", T.StringType())])
BATCH_ROWS = 1000


def cheapest_edits(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Least cost of a repair and its edits' initials, for turns given by role initial and fault.

    Of equally cheap repairs the one whose initials are least in ASCII order. Inserted and re-roled
    turns get the only role that can follow.
    """
    count = len(turns)
    # A turn with a fault costs its deletion at least.
    faults = [0] * (count + 1)
    for at in reversed(range(count)):
        faults[at] = faults[at + 1] + (DELETE[1] if turns[at][1] else 0)
    # least[4 * turn + state]: proven cost from there to the end.
    least = [0] * (4 * count + 4)
    least[4 * count + SYSTEM] = 2 * INSERT[1]
    least[4 * count + USER] = INSERT[1]

    @lru_cache(maxsize=None)
    def edits(role: str, fault: int, state: int) -> list[tuple[str, int, int, int]]:
        """Edits in ASCII order: initial, cost, turns consumed, state after it."""
        needed = SPEAKERS[state][0]
        found = [(DELETE[0], DELETE[1], 1, state), (INSERT[0], INSERT[1], 0, FOLLOWS[state][needed])]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_STAYS if fault == TRUNCATED else 0
            if role in FOLLOWS[state]:
                found.append((KEEP[0], KEEP[1] + extra, 1, FOLLOWS[state][role]))
            found.append((REROLE[0], REROLE[1] + extra, 1, FOLLOWS[state][needed]))
        return found

    def choices(at: int, state: int) -> list[tuple[str, int, int, int]]:
        if at < count:
            return edits(*turns[at], state)
        return [] if state in ENDS else [(INSERT[0], INSERT[1], 0, USER if state == SYSTEM else ASSISTANT)]

    def within(start: int, state: int, bound: int, goal: int) -> str | None:
        """The first path to ``goal`` in edit order by which a repair costs no more than ``bound``, or None and a higher ``least``."""
        # Each level: place, budget, its edits, the next one to try, and the least cost that its failures prove.
        path = [[start, state, bound, choices(start, state), 0, None]]
        audit: list[str] = []
        while path:
            at, state, budget, options, tried, proven = level = path[-1]
            if at == goal and (at < count or state in ENDS):
                return "".join(audit)
            if tried == len(options):
                least[4 * at + state] = max(least[4 * at + state], proven)
                path.pop()
                if path:
                    audit.pop()
                    above = path[-1]
                    total = above[3][above[4] - 1][1] + least[4 * at + state]
                    above[5] = total if above[5] is None else min(above[5], total)
                continue
            initial, price, consumed, after = options[tried]
            level[4] += 1
            total = price + least[4 * (at + consumed) + after]
            if total > budget:
                level[5] = total if proven is None else min(proven, total)
            else:
                audit.append(initial)
                path.append([at + consumed, after, budget - price, choices(at + consumed, after), 0, None])
        return None

    def search(start: int, state: int, goal: int) -> str:
        while (audit := within(start, state, least[4 * start + state], goal)) is None:
            pass
        return audit

    # The end of a long conversation comes first. Costs from there are then known, and searches in front can stop there.
    for goal in range(count, 0, -STRETCH):
        start = max(0, goal - STRETCH)
        behind = min(least[4 * goal : 4 * goal + 4])
        for at in range(start, goal):
            least[4 * at : 4 * at + 4] = [faults[at] - faults[goal] + behind] * 4
        for state in range(len(FOLLOWS)) if start else ():
            search(start, state, goal)
    audit = search(0, START, count)
    return least[START], audit


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a Spark schema."""
    arrow = to_arrow_schema(schema)
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)


def summarised(turns: list[int | None], roles_and_faults: list[tuple[str, int]], cost: int) -> dict[str, int]:
    known = [turn for turn in turns if turn is not None]
    faults = [fault for _, fault in roles_and_faults]
    return {"gaps": known[-1] - known[0] + 1 - len(set(known)) if known else 0, "blank": faults.count(BLANK),
            "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(a + b not in LEGAL for (a, _), (b, _) in pairwise(roles_and_faults)), "cost": cost}


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of conversations, of which first the faults and then the texts arrive, both in the order of turns."""
    for conv_id, of_conversation in groupby(rows, itemgetter(0)):
        parts = groupby(of_conversation, itemgetter(1))
        turns, found = [], []
        for _, _, turn, initial, fault, _, _ in next(parts)[1]:
            turns.append(turn)
            found.append((initial, fault))
        cost, audit = cheapest_edits(tuple(found))
        summary, state, texts = summarised(turns, found, cost), START, next(parts)[1]
        for position, edit in enumerate(audit):
            turn, role, text = None, SPEAKERS[state], ""
            if edit != INSERT[0]:
                _, _, turn, _, _, old_role, text = next(texts)
                role = role if edit == REROLE[0] else old_role
            if edit != DELETE[0]:
                state = FOLLOWS[state][role[0]]
            yield conv_id, position, edit, turn, role, text, None if position else summary


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): one row for each edit.

    ``edit`` is D for a deleted turn, I for an inserted one without text, K for one kept and R for one given to the
    other speaker; without the deleted ones the rows are the repaired conversation in the order of ``position``.
    The first row has a ``summary``: missing turn numbers, turns that are blank, that repeat an earlier one or
    that end without a full stop, question or exclamation mark, pairs of roles that cannot follow each other, and the cost.

    Turns are taken in the order of ``turn``, nulls first, equal numbers by role and a hash of the text. A null role
    or text counts as a space. A conversation is one task's work, whose memory does not grow with its texts. The
    rows of one stay together.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    faults = rows.withColumn("last", last).drop("text").withColumn("copy", copy).select(
        "conv_id", F.lit(0).alias("part"), "turn", F.left("role", F.lit(1)).alias("initial"),
        F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(0).alias("fault"),
        "role", F.lit(None).cast("string").alias("text"), "digest", "copy")
    texts = rows.select("conv_id", F.lit(1).alias("part"), "turn", F.lit(None).cast("string").alias("initial"),
                        F.lit(None).cast("int").alias("fault"), "role", "text", "digest", F.lit(0).alias("copy"))
    ordered = faults.unionByName(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "turn", "role", "digest", "copy").drop("digest", "copy")
    return ordered.mapInArrow(lambda batches: in_batches(edited(rows_of(batches)), EDITS), EDITS)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that :func:`repair_conversations` returned, taken directly from its result.

    The summary's columns, ``audit`` with the edits' initials, and the SHA-256 of the repaired turns as lines of ``role:text``.
    """
    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, edits in groupby(rows, itemgetter(0)):
            audit, summary, digest, between = [], {}, hashlib.sha256(), ""
            for _, _, edit, _, role, text, first in edits:
                audit.append(edit)
                summary = first or summary
                if edit != DELETE[0]:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield conv_id, *summary.values(), "".join(audit), digest.hexdigest()

    return repaired.mapInArrow(lambda batches: in_batches(reports(rows_of(batches)), REPORT), REPORT)
