"""Repair of conversation structure at the least cost.

A sound conversation alternates between user and assistant, ends with the
assistant and may begin with a system turn. Repairs are found by Knuth's
lightest-derivation agenda: an item says that the turns read so far can be
turned into the beginning of a sound conversation that ends in some state, and
is weighted with the cost and the audit (the edits' letters) of the cheapest
way. Items leave the agenda in order of (cost, audit), so each is final when it
first leaves. Long conversations are cut into blocks of turns whose items,
from every state to every state, are then combined in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.tables import saved
from wellspring.operators.integrity import assign_ids

#: ASCII white space; a turn of nothing else is blank.
SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Extra cost of leaving a turn in that ends in the middle of a sentence.
UNFINISHED = 1
#: What may follow: from a state, the first letter of a role leads to another state.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (START, ASSISTANT)
#: Turns planned together, and blocks combined at once.
TURNS, BLOCKS = 128, 64

#: From one state to another: cost, audit, and for each edit the first letter of the role it leaves (- for none).
ITEM = "struct<start: int, end: int, cost: long, audit: string, roles: string>"
_ITEM = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string()), ("roles", pa.string())])
Steps = list[dict[int, list[tuple[int, int, str, str]]]]


def _lightest(steps: Steps, start: int, insertions: bool) -> list[tuple[int, int, int, str, str]]:
    """The final item of each state that can be reached after all steps."""
    agenda, final, found = [(0, "", "", 0, start)], set(), []
    while agenda:
        cost, audit, roles, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(steps):
            found.append((start, state, cost, audit, roles))
        else:
            for end, more, edits, left in steps[at].get(state, ()):
                heappush(agenda, (cost + more, audit + edits, roles + left, at + 1, end))
        if insertions:
            for role in "ua":
                if (state, role) in FOLLOWS:
                    heappush(agenda, (cost + COST[INSERT], audit + INSERT, roles + role, at, FOLLOWS[state, role]))
    return found


def _edits(mark: str) -> dict[int, list[tuple[int, int, str, str]]]:
    """What can be done with one turn, by state: (end, cost, edit, role left)."""
    steps = {state: [(state, COST[DELETE], DELETE, "-")] for state in range(4)}
    if mark != "-":
        own, extra = mark.lower(), UNFINISHED * mark.isupper()
        for (state, role), end in FOLLOWS.items():
            if role == own:
                steps[state].append((end, COST[KEEP] + extra, KEEP, role))
            if role in "ua":
                steps[state].append((end, COST[REROLE] + extra, REROLE, role))
    return steps


def _plan(marks: str) -> list[tuple[int, int, int, str, str]]:
    """Items of a block of turns, each given by its role's first letter: a capital if unfinished, - if it must go."""
    steps = [_edits(mark) for mark in marks]
    return [item for start in range(4) for item in _lightest(steps, start, insertions=True)]


def _combine(blocks: list[list[dict]]) -> list[tuple[int, int, int, str, str]]:
    """Items of consecutive blocks taken together."""
    if len(blocks) == 1:
        return [tuple(item.values()) for item in blocks[0]]
    steps: Steps = []
    for items in blocks:
        steps.append({})
        for item in items:
            steps[-1].setdefault(item["start"], []).append((item["end"], item["cost"], item["audit"], item["roles"]))
    return [item for start in range(4) for item in _lightest(steps, start, insertions=False)]


def _remembered_plans() -> Callable[[str], list]:
    """`_plan` with a memory of its own for each task: most conversations are short, and many are alike."""
    return lru_cache(maxsize=20_000)(_plan)


def _with_items(df: DataFrame, column: str, planner: Callable[[], Callable]) -> DataFrame:
    """`df` with items, which a planner made in each task derives from the values of `column`; that column goes."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items_of = planner()
        for batch in batches:
            items = pa.array([items_of(value) for value in batch.column(column).to_pylist()], pa.list_(_ITEM))
            rest = batch.drop_columns([column])
            yield pa.RecordBatch.from_arrays([*rest.columns, items], [*rest.schema.names, "items"])

    rest = df.drop(column)
    return df.select(*rest.columns, column).mapInArrow(add, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rest.schema)}, items array<{ITEM}>")


def _in_order(values: Column, name: str) -> Column:
    """One value of each struct, in order of the structs' first field."""
    return F.transform(F.array_sort(F.collect_list(values)), lambda x: x[name])


@dataclass
class Repair:
    """What was found and done.

    `reports` has a row per conversation: conv_id, blank, duplicate, truncated
    (turns by their first fault), gaps (turn numbers missing between the least
    and the greatest), illegal (neighbours whose roles may not follow each
    other), cost and audit. `turns` has a row per edit: conv_id, place (from
    0), edit (K kept, R given another role, D deleted, I inserted), role and
    text. A deleted turn keeps the role and text it had.
    """

    reports: DataFrame
    turns: DataFrame


def find_faults(turns: DataFrame) -> DataFrame:
    """All turns in order, numbered by seq through all conversations, with the first fault of each or null.

    A turn is blank, a duplicate (of an earlier one with its role and text) or
    truncated (its last character but white space is not . ! or ?).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    rows = saved(assign_ids(rows, order, id_col="seq"), "ordered-turns")
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("first"))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(end == "", F.lit("blank")).when(F.col("first").isNull(), F.lit("duplicate")).when(~end.isin(".", "!", "?"), F.lit("truncated"))
    return rows.join(firsts, "seq", "left").withColumn("fault", fault).drop("first")


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of `turns` (conv_id, turn, role, text) at the least cost.

    A turn can be kept, become the user's or the assistant's, or be deleted; an
    empty turn of either can be inserted anywhere. Blank and duplicate turns
    must go. Among repairs of equal cost the one with the least audit wins.
    Turns go by number, those without one first, and equal numbers by role and
    text. Null roles and texts are read as empty; turns with a null conv_id
    form one conversation; repeated rows are duplicates; an empty table gives
    empty results. Other columns are ignored. A conversation's audit is one
    string, so it is limited to two billion edits.
    """
    faulty = saved(find_faults(turns), "faulty-turns")
    letter = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), F.lit("-")).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    block = F.floor(F.col("seq") / TURNS).alias("block")
    rows = faulty.select("conv_id", block, F.struct("seq", mark.alias("mark")).alias("row"))
    marks = rows.groupBy("conv_id", "block").agg(F.array_join(_in_order(F.col("row"), "mark"), "").alias("marks"))
    items, blocks = _with_items(marks, "marks", _remembered_plans), (faulty.agg(F.max("seq")).first()[0] or 0) // TURNS + 1
    while blocks > 1:
        wider = items.groupBy("conv_id", F.floor(F.col("block") / BLOCKS).alias("wide")).agg(_in_order(F.struct("block", "items"), "items").alias("parts"))
        items, blocks = _with_items(wider.withColumnRenamed("wide", "block"), "parts", lambda: _combine), -(-blocks // BLOCKS)
    sound = F.filter("items", lambda x: (x["start"] == START) & x["end"].isin(*SOUND_ENDS))
    best = F.array_min(F.transform(sound, lambda x: F.struct(x["cost"], x["audit"], x["roles"])))
    plans = saved(items.select("conv_id", best.alias("best")).select("conv_id", "best.*"), "repair-plans")
    return Repair(_reports(faulty, letter, plans), _repaired(faulty, plans))


def _reports(faulty: DataFrame, letter: Column, plans: DataFrame) -> DataFrame:
    before = faulty.select((F.col("seq") + 1).alias("seq"), F.col("conv_id").alias("before_id"), letter.alias("before"))
    pairs = faulty.select("seq", "conv_id", "turn", "fault", letter.alias("letter")).join(before, "seq", "left")
    neighbours = F.col("before").isNotNull() & F.col("conv_id").eqNullSafe(F.col("before_id"))
    illegal = neighbours & ~F.concat("before", "letter").isin("su", "ua", "au")
    # Turn numbers are counted once each before the counts of a conversation are added up.
    numbers = pairs.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if(illegal).alias("illegal"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    totals = numbers.groupBy(F.col("conv_id").alias("id")).agg(gaps.alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    return totals.join(plans, F.col("id").eqNullSafe(F.col("conv_id"))).drop("id", "roles")


def _repaired(faulty: DataFrame, plans: DataFrame) -> DataFrame:
    """Edits spread over the turns they concern, a stretch of each audit at a time."""
    stretch = 4096
    starts = plans.where("audit <> ''").withColumn("at", F.explode(F.sequence(F.lit(0), F.floor((F.length("audit") - 1) / stretch))))
    part = lambda c: F.substr(F.col(c), F.col("at") * stretch + 1, F.lit(stretch))
    parts = starts.select("conv_id", "at", part("audit").alias("audit"), part("roles").alias("roles"))
    read = F.length(F.regexp_replace("audit", INSERT, ""))
    earlier = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("read", F.coalesce(F.sum(read).over(earlier), F.lit(0)))
    edits = parts.select("*", F.posexplode(F.split("audit", "")).alias("n", "edit"))
    turn = F.col("read") + F.length(F.regexp_replace(F.substr("audit", F.lit(1), F.col("n")), INSERT, ""))
    edits = edits.select("conv_id", (F.col("at") * stretch + F.col("n")).alias("place"), "edit", F.substr("roles", F.col("n") + 1, F.lit(1)).alias("left"), turn.alias("turn"))
    firsts = faulty.groupBy(F.col("conv_id").alias("id")).agg(F.min("seq").alias("first"))
    edits = edits.join(firsts, F.col("id").eqNullSafe(F.col("conv_id")))
    # An inserted turn has no row of its own; a number of its own keeps such edits from meeting in one task.
    seq = F.when(F.col("edit") != INSERT, F.col("first") + F.col("turn")).otherwise(-F.xxhash64("conv_id", "place").bitwiseAND(F.lit((1 << 62) - 1)) - 1)
    joined = edits.withColumn("seq", seq).join(faulty.select("seq", "role", "text"), "seq", "left")
    role = F.when(F.col("edit").isin(KEEP, DELETE), F.col("role")).when(F.col("left") == "u", F.lit("user")).otherwise("assistant")
    return joined.select("conv_id", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text` lines, deleted turns left out; `turns` as of `Repair.turns`.

    Texts are read in order one at a time, so memory doesn't grow with a conversation's length.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, lines = None, None, 0
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state, lines = conv_id, hashlib.sha256(), 0
                if (text := line.as_py()) is not None:
                    state.update((b"\n" if lines else b"") + text.encode())
                    lines += 1
            yield pack(done, batch.schema.field("conv_id").type)
        if state is not None:
            yield pack([(current, state.hexdigest())], batch.schema.field("conv_id").type)

    def pack(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])

    line = F.when(F.col("edit") != DELETE, F.concat("role", F.lit(":"), "text"))
    ordered = turns.select("conv_id", "place", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "line").mapInArrow(digest, f"conv_id {id_type}, sha256 string")
