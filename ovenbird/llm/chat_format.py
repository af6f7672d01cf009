"""Format conversations as training examples of a bounded number of tokens.

Running totals of the turns' tokens cut a conversation into windows at turns.  Every window begins with the
conversation's system turn and repeats a little of what came before, but only new answers are under its loss
mask, so each answer is learned from once.  Everything is done with built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbird.llm.turns import SECTION, long_conversations, per_conversation, section_of

TURN, END = "<|im_start|>", "<|im_end|>\n"  # a turn is TURN role, line end, text END
TARGET = "assistant"
BUDGET = 4096  # tokens of a window
HISTORY = 4  # earlier turns that a window repeats at most
TOKEN = r"[\p{L}\p{M}]{1,6}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"  # about what common tokenizers make one token
OVERHEAD = 4  # tokens that mark a turn

# Strings that chat templates give a meaning, without their first character.  <nl> stands for a line end in a role.
CONTROLS = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|\|endoftext\|>|nl>"


def escape(text: Column) -> Column:
    """A backslash behind the first character keeps a control string from being read as one."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROLS}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROLS}))", "$1$2")


def token_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN))


def _with_context(conversations: DataFrame, long: DataFrame, section: int) -> DataFrame:
    """All turns, and copies of the system turn and of the last few turns before it for each later section of a conversation.

    ``kind`` is 0 for the system turn of a later section, 1 for copies of earlier turns and 2 for turns of the section itself.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", section_of(F.col("turn"), section).alias("section"), F.lit(2).alias("kind"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    of_long = turns.join(long, "conv_id", "left_semi")
    first = of_long.groupBy("conv_id").agg(F.min("section").alias("first"))
    opening = of_long.join(first, "conv_id").where("section = first").groupBy("conv_id", "first").agg(F.min(F.struct("turn", "role", "text")).alias("opening"))
    later = of_long.select("conv_id", "section").distinct().join(opening.where("opening.role = 'system'"), "conv_id").where("section > first")
    before = of_long.where(F.pmod("turn", F.lit(section)) >= section - HISTORY).withColumns({"section": F.col("section") + 1, "kind": F.lit(1)})
    return turns.unionByName(later.select("conv_id", "section", F.lit(0).alias("kind"), "opening.*")).unionByName(before)


def windows(
    spark: SparkSession, conversations: DataFrame, tokens: Callable[[Column], Column] = token_count, budget: int = BUDGET, section: int = SECTION
) -> DataFrame:
    """One row per training example: conv_id, section, window, n_turns, repeated, n_tokens, text and loss.

    The first ``repeated`` of a window's turns are the system turn and history from earlier windows.  ``loss`` has where
    (from 1) and how long the answers to learn are in ``text``, in characters.  ``tokens`` counts the tokens of a text.

    A turn of more than a quarter of ``budget`` is never cut; it has a window to itself, which is the only kind that
    can be over the budget, unless the system turn is that long.  ``conversations`` has conv_id, turn, role and text;
    other columns are left out, and so are turns without a conv_id.  Turns go by number, those without one first, equal numbers by role and text.  A null
    role or text is an empty one.
    """
    return _windows(conversations, long_conversations(spark, conversations, section), tokens, budget, section)


def _windows(conversations: DataFrame, long: DataFrame, tokens: Callable[[Column], Column], budget: int, section: int) -> DataFrame:
    in_order = Window.partitionBy("conv_id", "section").orderBy("kind", "turn", "role", "text")
    before, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    own, quarter = F.col("kind") == 2, budget // 4
    turns = (
        _with_context(conversations, long, section)
        .withColumn("tokens", tokens(F.col("text")) + OVERHEAD)
        .withColumns({
            "at": F.row_number().over(in_order),
            "start": F.coalesce(F.sum("tokens").over(before), F.lit(0)),
            "large": 2 * F.count_if(own & (F.col("tokens") > quarter)).over(so_far) - (F.col("tokens") > quarter).cast("int"),
            "system": (F.row_number().over(in_order) == 1) & (F.col("role") == "system"),
        })
        # short turns share a window while they begin in the same half budget and no large turn is between them
        .withColumn("span", F.when(own, F.struct("large", F.floor(F.col("start") / (budget // 2)).alias("half"))))
        .withColumn("opens", own & ~F.col("span").eqNullSafe(F.lag("span").over(in_order)))
        .withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far))
        .withColumn("last", F.max("window").over(Window.partitionBy("conv_id", "section")))
        .withColumn("prompt", F.first(F.when(F.col("system"), F.col("tokens"))).over(so_far))
    )
    # a turn is also history of the windows that open within the next few turns, if all between fits a quarter budget
    ahead = F.array(*[F.lead(F.struct("opens", "window", "start"), k).over(in_order) for k in range(1, HISTORY + 1)])
    fits = lambda x: x["opens"] & (x["start"] - F.col("start") + F.coalesce("prompt", F.lit(0)) <= quarter)
    history = F.transform(F.filter("ahead", fits), lambda x: x["window"])
    later = F.when(F.col("window") < F.col("last"), F.sequence(F.col("window") + 1, F.col("last"))).otherwise(F.array().cast("array<bigint>"))
    repeats = F.transform(F.when(F.col("system"), later).otherwise(history), lambda w: F.struct(w.alias("window"), F.lit(False).alias("new")))
    itself = F.when(own, F.array(F.struct("window", F.lit(True).alias("new")))).otherwise(F.array().cast("array<struct<window:bigint,new:boolean>>"))
    text = escape(F.col("text"))
    placed = turns.withColumn("ahead", ahead).select(
        "conv_id", "section", "at", "tokens", F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<nl>")), F.lit("\n")).alias("head"),
        text.alias("text"), (F.col("role") == TARGET).alias("target"), F.explode(F.concat(itself, repeats)).alias("place"))
    examples = placed.groupBy("conv_id", "section", "place.window").agg(
        F.sort_array(F.collect_list(F.struct("at", "head", "text", (F.col("target") & F.col("place.new")).alias("learned")))).alias("turns"),
        F.count_if(~F.col("place.new")).cast("int").alias("repeated"), F.sum("tokens").alias("n_tokens"))
    return examples.select(
        "conv_id", "section", "window", F.size("turns").alias("n_turns"), "repeated", "n_tokens",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("text"), _loss("turns").alias("loss"))


def _loss(turns: str) -> Column:
    """Begin (from 1) and length of the texts to learn in the joined turns."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin, length = state["at"] + F.length(turn["head"]), F.length(turn["text"])
        span = F.array(F.struct(begin.alias("begin"), length.alias("length")))
        return F.struct((begin + length + len(END)).alias("at"), F.when(turn["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def read_turns(text: Column, repeated: Column) -> Column:
    """The new turns of a window as an array of role and text, as they were before formatting."""
    pieces = F.split(text, END.replace("|", r"\|"))
    new = F.slice(pieces, repeated + 1, F.size(pieces) - 1 - repeated)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), "\n", 1)
        text = F.substr(piece, F.lit(len(TURN) + 2) + F.length(role))
        return F.struct(unescape(F.replace(role, F.lit("<nl>"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(new, turn)


def digest(spark: SparkSession, conversations: DataFrame, budget: int = BUDGET, section: int = SECTION) -> DataFrame:
    """Format conversations and sum up what can be read back from the result, in one row for each.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each turn), loss_chars and loss_sha256 (of
    all text under the loss mask) and formatted_chars.  Rows are taken as in ``windows``.
    """
    long = long_conversations(spark, conversations, section)
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substr("text", s["begin"], s["length"]))), "")
    parts = (
        _windows(conversations, long, token_count, budget, section)
        .withColumn("turns", read_turns(F.col("text"), F.col("repeated")))
        .select("conv_id", "section", F.struct(
            "window", F.size("turns").alias("n"), F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            learned.alias("learned"), F.length("text").alias("chars")).alias("example"))
        .groupBy("conv_id", "section").agg(F.sort_array(F.collect_list("example")).alias("examples")))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: F.array_join(p["examples"][name], "")), "")
    total = lambda name: F.aggregate(F.flatten(F.transform("parts", lambda p: p["examples"][name])), F.lit(0).cast("long"), lambda a, x: a + x)
    return per_conversation(parts, long).withColumn("learned", joined("learned")).select(
        "conv_id", total("n").alias("n_turns"), F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), total("chars").alias("formatted_chars"))
