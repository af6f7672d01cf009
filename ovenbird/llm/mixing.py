"""Mix sources to target weights, with a low-discrepancy schedule of equal blocks of words.

Every source is a tape: its documents in a shuffled order, cut into blocks of the same number of
words.  Slots of the mix are golden-ratio points, mapped through the cumulative shares of the
sources, so every stretch of the mix holds each source close to its share.  The n-th slot of a
source takes the n-th block of its tape and starts again when the tape ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbird.functions.ranking import prefix_sum
from ovenbird.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
WITH_BLANKS = WORD + r"[\x20\x09-\x0D]*"
GOLDEN = 0.6180339887498949
CELLS = 1024  # the unit interval is cut into so many cells to look up the source of a point
RANGES = 1024  # a source's documents, and the slots, are numbered in so many ranges at once


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Words to take from each source, as many in total as there are.

    Sources in code point order, null last, get ``weights`` in turn.  No target is above
    ``most_repeats`` times the source's own size; what is cut off is shared out again by weight.
    With targets ``min(weight * level, limit)``, the level is the largest of the levels that result
    from holding the first sources at their limits, in order of limit by weight.  The windows here
    run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumns({
        "source_no": turn,
        "weight": F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"),
        "limit": F.col("source_size") * most_repeats,
    })
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        sources.withColumn("level", rest / F.sum("weight").over(onward))
        .withColumn("target", F.least(F.col("weight") * F.max("level").over(everything), F.col("limit").cast("double")))
        .withColumn("share_end", F.try_divide(F.sum("target").over(by_name), F.sum("target").over(everything)))
        .withColumn("share_start", F.coalesce(F.lag("share_end").over(by_name), F.lit(0.0)))
        .select("source", "source_no", "source_size", "target", "share_start", "share_end")
    )


def schedule(spark: SparkSession, sources: DataFrame, slots: int, block_words: int) -> DataFrame:
    """The mix in order: each slot's source, the block that it takes, and the number of words of it.

    A source stops at its target, within a block if need be.  The few slots that the points leave
    a source short of follow at the end.
    """
    size, target = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / block_words)
    rest = target % size
    used = sources.where((size > 0) & (target > 0)).withColumns({
        "blocks": blocks, "words_due": target,
        "slots_due": F.floor(target / size) * blocks + F.ceil(rest / block_words),
    })
    cells = F.sequence(F.floor(F.col("share_start") * CELLS), F.least(F.floor(F.col("share_end") * CELLS), F.lit(CELLS - 1)))
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", F.col("slot") * GOLDEN % 1)
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(used.select("source_no", "share_start", "share_end", F.explode(cells).alias("cell")), "cell")
        .where((F.col("point") >= F.col("share_start")) & (F.col("point") < F.col("share_end")))
        .select("slot", "source_no", F.floor(F.col("slot") * RANGES / F.lit(slots)).alias("range"))
    )
    ranked = prefix_sum(drawn, ["source_no"], ["slot"], F.lit(1), "turn", bucket="range").select("slot", "source_no", "turn")
    short = (
        used.join(drawn.groupBy("source_no").agg(F.count("*").alias("drawn")), "source_no", "left")
        .withColumn("drawn", F.coalesce("drawn", F.lit(0)))
        .where(F.col("drawn") < F.col("slots_due"))
        .select("source_no", F.explode(F.sequence("drawn", F.col("slots_due") - 1)).alias("turn"))
        .withColumn("slot", F.lit(slots - 1).cast("long") + F.row_number().over(Window.orderBy("turn", "source_no")))
    )
    block = F.col("turn") % F.col("blocks")
    block_size = F.least(F.lit(block_words), size - block * block_words)
    done = F.floor(F.col("turn") / F.col("blocks")) * size + block * block_words
    return (
        ranked.unionByName(short)
        .join(used.select("source_no", "source_size", "blocks", "slots_due", "words_due"), "source_no")
        .where(F.col("turn") < F.col("slots_due"))
        .select("slot", "source_no", block.alias("block"), block_size.alias("block_size"),
                F.least(block_size, F.col("words_due") - done).alias("words"))
    )


def mix_spans(
    spark: SparkSession, documents: DataFrame, weights: tuple[int, ...], most_repeats: int, block_words: int, least_slots: int, *kept: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of ``documents`` (row, doc_id, source, size and the columns ``kept``), the sources with their targets, and what each slot takes.

    The latter has slot, place (in the slot, in words), row, first_word (from 0) and words.
    """
    rows = saved(spark, documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size"), *kept,
    ), "mix-documents")
    sizes = rows.select("row", "doc_id", "source", "size")
    sources = saved(spark, source_targets(sizes, weights, most_repeats), "mix-sources")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    block_words = max(1, min(block_words, -(-total // least_slots)))
    slots = schedule(spark, sources, -(-total // block_words), block_words).select("slot", "source_no", "block", F.col("words").alias("due"))
    order = F.xxhash64("doc_id", "size")
    tape = prefix_sum(
        sizes.where("size > 0").join(sources.select("source", "source_no").withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .drop("named", "source").withColumns({"order": order, "range": F.floor(order / 2.0**64 * RANGES)}),
        ["source_no"], ["order", "doc_id", "size", "row"], "size", "begin", bucket="range",
    )
    end = F.col("begin") + F.col("size")
    of_block = F.sequence(F.floor(F.col("begin") / block_words), F.floor((end - 1) / block_words))
    block_begin = F.col("block") * block_words
    place = F.greatest(F.col("begin") - block_begin, F.lit(0))
    spans = (
        tape.select("row", "source_no", "begin", end.alias("end"), F.explode(of_block).alias("block"))
        .join(slots, ["source_no", "block"])
        .select("slot", place.alias("place"), "row", (block_begin + place - F.col("begin")).alias("first_word"),
                (F.least(F.col("end") - block_begin, F.col("due")) - place).alias("words"))
        .where("words > 0")
    )
    return rows, sources, spans


def mix_texts(
    spark: SparkSession,
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most_repeats: int = 3,
    block_words: int = 8192,
    least_slots: int = 65536,
) -> DataFrame:
    """The mix itself: slot, place, doc_id, source, first_word, words and text, to be read in order of slot and place.

    A slot holds one block of a source, and each row of it the part that is from one document, with the
    blanks after its words.  See ``mix_sources`` for the parameters.
    """
    rows, _, spans = mix_spans(spark, documents, weights, most_repeats, block_words, least_slots, "text")
    of_row = spans.groupBy("row").agg(F.collect_list(F.struct("slot", "place", "first_word", "words")).alias("spans"))
    text = F.array_join(F.slice("all_words", (F.col("span.first_word") + 1).cast("int"), F.col("span.words").cast("int")), "")
    return (
        rows.join(of_row, "row")
        .select("doc_id", "source", F.regexp_extract_all("text", F.lit(WITH_BLANKS), F.lit(0)).alias("all_words"), "spans")
        .select("doc_id", "source", "all_words", F.explode("spans").alias("span"))
        .select("span.slot", "span.place", "doc_id", "source", "span.first_word", "span.words", text.alias("text"))
    )


def mix_sources(
    spark: SparkSession,
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most_repeats: int = 3,
    block_words: int = 8192,
    least_slots: int = 65536,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``documents`` needs doc_id, source and text.  Returns one row per row of it: doc_id, source,
    size (words), source_size, target (its source's) and taken.  A null text has no words and a null
    source is a source.  Blocks have ``block_words`` words, fewer where that gives less than
    ``least_slots`` slots.  The shuffled order depends on doc_id and size alone, so reruns agree;
    rows alike in both may trade places.  Without any words, targets are 0.
    """
    rows, sources, spans = mix_spans(spark, documents, weights, most_repeats, block_words, least_slots)
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        rows.select("row", "doc_id", F.col("source").alias("named"), "size").join(taken, "row", "left")
        .join(sources, F.col("source").eqNullSafe(F.col("named")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
