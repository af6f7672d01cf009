"""Repair the structure of conversations with the fewest changes.

A conversation should be an optional system turn and then pairs of a user's and an assistant's turn.  Turns may
be kept (K), given the other role (R), deleted (D) or inserted without text (I).  Blank and repeated
turns must go; a turn that breaks off costs a little if it stays.  The cheapest edits are found from the end
of the conversation to its beginning, and of equally cheap ones the first in ASCII order are taken.

The search keeps the costs of what is still to come only at checkpoints, about the square root of the number of
turns, and works out those between again while it walks forward.  It sees one character a turn; texts stay in
the sections that they are in.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenbird.llm.storage import saved
from ovenbird.llm.turns import SECTION, long_conversations, per_conversation, section_of

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, BROKEN_OFF = 3, 2, 2, 1

# Where a conversation stands: at its start, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # whose turn it is then, the system's aside
AFTER_LAST = (0, 2 * INSERT, INSERT, 0)  # cost of what is missing after the last turn

# A turn as the search sees it: the role's initial, "-" for any other, in upper case ("_") if it breaks off, or
# "x" if it must go.  A step is D, K, the role given (u, a) or the role of an inserted turn (U, A).
MUST_GO = "x"


def _kept(turn: str, state: int) -> int | None:
    """The state after keeping a turn, if it may follow."""
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
    return role if role is not None and (role == NEXT[state] or role == SYSTEM and state == START) else None


def _costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from before a turn to the end in each state, from the costs after it."""
    stays = BROKEN_OFF if turn == "_" or turn.isupper() else 0
    direct = []
    for state in range(4):
        best = DELETE + after[state]
        if turn != MUST_GO:
            best = min(best, REROLE + stays + after[NEXT[state]])
            if (kept := _kept(turn, state)) is not None:
                best = min(best, stays + after[kept])
        direct.append(best)
    user, assistant = min(direct[USER], INSERT + direct[ASSISTANT]), min(direct[ASSISTANT], INSERT + direct[USER])
    return min(direct[START], INSERT + user), min(direct[SYSTEM], INSERT + user), user, assistant


def _steps_at(turn: str, state: int, before: tuple[int, ...], after: tuple[int, ...]) -> tuple[str, int]:
    """The first cheapest steps in ASCII order (D, I, K, R) up to and including a turn, and the state after it."""
    steps = ""
    stays = BROKEN_OFF if turn == "_" or turn.isupper() else 0
    while before[state] != DELETE + after[state]:
        if before[state] == INSERT + before[NEXT[state]]:
            state = NEXT[state]
            steps += " UA"[state - 1]
            continue
        kept = _kept(turn, state)
        if kept is not None and before[state] == stays + after[kept]:
            return steps + "K", kept
        return steps + " ua"[NEXT[state] - 1], NEXT[state]
    return steps + "D", state


def cheapest_steps(turns: str) -> list[str]:
    """For each turn, the inserted turns before it and what is done with it; a last entry has those inserted at the end."""
    block = max(1, isqrt(len(turns)))
    checkpoints, costs = {}, AFTER_LAST
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(turns):
            checkpoints[i + 1] = costs
        costs = _costs_before(turns[i], costs)
    state, result = START, []
    for begin in range(0, len(turns), block):
        part = turns[begin : begin + block]
        costs = [checkpoints[begin + len(part)]]
        for turn in reversed(part):
            costs.append(_costs_before(turn, costs[-1]))
        for turn, before, after in zip(part, costs[:0:-1], costs[-2::-1]):
            steps, state = _steps_at(turn, state, before, after)
            result.append(steps)
    return [*result, {START: "", SYSTEM: "UA", USER: "A", ASSISTANT: ""}[state]]


@lru_cache(maxsize=100_000)
def remembered_steps(turns: str) -> list[str]:
    """``cheapest_steps`` for short conversations, which are often alike."""
    return cheapest_steps(turns)


def _steps_cost(turns: str, steps: list[str]) -> int:
    made = "".join(steps)
    stay = sum(turn == "_" or turn.isupper() for turn, step in zip(turns, steps) if step[-1:] != "D")
    return DELETE * made.count("D") + REROLE * (made.count("u") + made.count("a")) + INSERT * (made.count("U") + made.count("A")) + BROKEN_OFF * stay


def _mark_repeated(turns: str, keys: list[str], earlier: list[str] | None) -> str:
    """``turns`` with those marked as to go whose key came before, here or in ``earlier``."""
    seen, result = set(() if earlier is None else earlier), []
    for turn, key in zip(turns, keys):
        result.append(MUST_GO if key in seen else turn)
        seen.add(key)
    return "".join(result)


@F.pandas_udf(T.StringType())
def _marked(turns: pd.Series, keys: pd.Series, earlier: pd.Series) -> pd.Series:
    return pd.Series([_mark_repeated(*x) for x in zip(turns, keys, earlier)], dtype=object)


@F.pandas_udf(T.StructType().add("steps", T.ArrayType(T.StringType())).add("cost", T.LongType()))
def _settled(turns: pd.Series, steps: pd.Series) -> pd.DataFrame:
    """Steps of a short conversation, or those given, and what they cost."""
    found = [remembered_steps(t) if s is None else list(s) for t, s in zip(turns, steps)]
    return pd.DataFrame({"steps": found, "cost": [_steps_cost(*x) for x in zip(turns, found)]})


def _turns(conversations: DataFrame, section: int) -> DataFrame:
    """Turns with their section, their character for the search and a key that only equal turns share."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("-")
    seen_as = F.when(last == "", MUST_GO).when(last.isin(".", "!", "?"), initial).otherwise(F.translate(initial, "sua-", "SUA_"))
    return conversations.where("conv_id IS NOT NULL").select(
        "conv_id", section_of(F.col("turn"), section).alias("section"), F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
        initial.alias("initial"), seen_as.alias("seen_as"), role.alias("role"), text.alias("text"))


def _in_order(turns: DataFrame, *fields: str) -> DataFrame:
    return turns.groupBy("conv_id", "section").agg(F.sort_array(F.collect_list(F.struct("turn", "key", *fields))).alias("turns"))


def _characters(field: str) -> Column:
    return F.array_join(F.col(f"turns.{field}"), "")


def _long_steps(spark: SparkSession, turns: DataFrame, long: DataFrame) -> DataFrame:
    """For each section of long conversations its steps, and the keys that it repeats from earlier sections."""
    narrow = saved(spark, turns.join(long, "conv_id", "left_semi").select("conv_id", "section", "turn", "key", "seen_as"), "repair-turns")
    first = narrow.groupBy("conv_id", "key").agg(F.min("section").alias("first"), F.max("section").alias("last")).where("first < last")
    earlier = narrow.join(first, ["conv_id", "key"]).where("section > first").groupBy("conv_id", "section").agg(F.collect_set("key").alias("earlier"))
    sections = _in_order(narrow, "seen_as").join(earlier, ["conv_id", "section"], "left")
    sections = saved(spark, sections.select("conv_id", "section", _marked(_characters("seen_as"), "turns.key", "earlier").alias("marked"), "earlier"), "repair-sections")

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("section")
        steps = cheapest_steps("".join(rows.marked))
        ends = rows.marked.str.len().cumsum().tolist()
        parts = [steps[begin:end] for begin, end in zip([0, *ends], ends)]
        parts[-1] = [*parts[-1], steps[-1]]
        return pd.DataFrame({"conv_id": rows.conv_id, "section": rows.section, "steps": parts})

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    steps = sections.select("conv_id", "section", "marked").groupBy("conv_id").applyInPandas(walk, f"conv_id {conv_id}, section long, steps array<string>")
    return saved(spark, steps.join(sections.select("conv_id", "section", "earlier"), ["conv_id", "section"]), "repair-steps")


def _repaired_sections(spark: SparkSession, conversations: DataFrame, long: DataFrame, section: int) -> DataFrame:
    """conv_id, section, its turns in order, marked (a character for each), steps (a string for each, and one for the end) and cost."""
    turns = _turns(conversations, section)
    found = _in_order(turns, "initial", "seen_as", "role", "text").join(_long_steps(spark, turns, long), ["conv_id", "section"], "left")
    found = found.withColumn("marked", _marked(_characters("seen_as"), "turns.key", "earlier")).withColumn("settled", _settled("marked", "steps"))
    return found.select("conv_id", "section", "turns", "marked", "settled.steps", "settled.cost")


def repair(spark: SparkSession, conversations: DataFrame, section: int = SECTION) -> DataFrame:
    """The repaired turns: conv_id, place (their order), turn (null if inserted), edit (K, R or I), role and text.

    ``conversations`` has conv_id, turn, role and text; other columns are left out, and so are turns without a conv_id.  Turns without a number come first,
    and different turns with the same number are in order of a hash.  A null role is none of the known ones, and a
    null text is blank.  A conversation of which nothing stays has no rows.
    """
    sections = _repaired_sections(spark, conversations, long_conversations(spark, conversations, section), section)
    step = F.col("step")
    inserted = step.isin("U", "A")
    return (
        sections.select("conv_id", "section", "turns", F.posexplode("steps").alias("at", "steps"))
        .select("conv_id", "section", "at", F.get("turns", F.col("at")).alias("old"), F.posexplode(F.split("steps", "")).alias("nth", "step"))
        .where("step NOT IN ('', 'D')")
        .select(
            "conv_id", F.struct("section", "at", "nth").alias("place"), F.when(~inserted, F.col("old.turn")).alias("turn"),
            F.translate(step, "uaUA", "RRII").alias("edit"),
            F.when(step == "K", F.col("old.role")).when(F.lower(step) == "u", "user").otherwise("assistant").alias("role"),
            F.when(inserted, "").otherwise(F.col("old.text")).alias("text"))
    )


def audit(spark: SparkSession, conversations: DataFrame, section: int = SECTION) -> DataFrame:
    """Faults and repairs of each conversation, in one row.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated turns (each
    under its first fault), illegal (neighbours whose roles can't follow each other), cost, audit (the edits in
    order) and repaired_sha256 (of the repaired turns as ``role:text``, joined by line ends).  Rows are taken as in ``repair``.
    """
    long = long_conversations(spark, conversations, section)

    def written(turn: Column, steps: Column) -> Column:
        """The lines that stand for a turn once repaired: inserted ones, then its own unless it is deleted."""
        own = F.right(steps, F.lit(1))
        role = F.when(own == "K", turn["role"]).when(own == "u", "user").when(own == "a", "assistant")
        return F.concat(
            F.replace(F.replace(F.translate(steps, "DKua", ""), F.lit("A"), F.lit("assistant:\n")), F.lit("U"), F.lit("user:\n")),
            F.coalesce(F.concat(role, F.lit(":"), turn["text"], F.lit("\n")), F.lit("")))

    number = F.col("turns.turn")
    parts = _repaired_sections(spark, conversations, long, section).select(
        "conv_id", "section", "cost", F.array_min(number).alias("low"), F.array_max(number).alias("high"),
        F.size(F.array_distinct(F.array_compact(number))).alias("numbers"), _characters("initial").alias("initials"),
        F.regexp_count(_characters("seen_as"), F.lit(MUST_GO)).alias("blank"), F.regexp_count("marked", F.lit(MUST_GO)).alias("must_go"),
        F.regexp_count("marked", F.lit("[A-Z_]")).alias("truncated"), F.translate(F.array_join("steps", ""), "uaUA", "RRII").alias("audit"),
        F.array_join(F.zip_with("turns", "steps", written), "").alias("text"))
    total = lambda name: F.aggregate(f"parts.{name}", F.lit(0).cast("long"), lambda a, x: a + x)
    initials, text = F.array_join("parts.initials", ""), F.array_join("parts.text", "")
    return per_conversation(parts, long).select(
        "conv_id", F.coalesce(F.array_max("parts.high") - F.array_min("parts.low") + 1 - total("numbers"), F.lit(0)).alias("gaps"),
        total("blank").alias("blank"), (total("must_go") - total("blank")).alias("duplicate"), total("truncated").alias("truncated"),
        (F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"), total("cost").alias("cost"),
        F.array_join("parts.audit", "").alias("audit"), F.sha2(F.left(text, F.length(text) - 1), 256).alias("repaired_sha256"))
