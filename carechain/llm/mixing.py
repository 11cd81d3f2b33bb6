"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled into one stream and cut into blocks of equal word count.  The
slots of the mix map golden-ratio points through the sources' cumulative shares, so any stretch of
the mix already holds the sources in proportion; a slot's rank within its source names the block it
takes, starting over when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carechain.llm.running import stretch_count, with_running_total
from carechain.session import cut_lineage

WEIGHTS = (3, 1, 2)        # weights of the sources in order, repeating
SHARE_OF_INPUT = 1.5       # words of the mix per word of the input
MAX_REPEATS = 2            # no source is used more often than this
BLOCK_WORDS = 256
GOLDEN_STEP, GOLDEN_SIZE = 1327217885, 1 << 31   # golden-ratio fraction as a step on a ring of 2^31 points
CELLS = 1024               # equal cells of [0, 1) that route points to sources by an equality join


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE_OF_INPUT,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: shares by weight, capped, the excess shared again by weight.

    ``sizes`` has one row per source (source, source_size).  The final shares are ``level * weight``
    for sources under their cap.  The level follows directly from the sources sorted by the level
    at which each is full, so no iteration is needed.
    """
    # These windows see one row per source, never the documents.
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.lit(float(repeats)) * F.col("source_size")).withColumn(
        "full_at", F.col("cap") / F.col("weight"))
    up_to = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("source_size").over(everything) * F.lit(share)
    at_level = F.sum("cap").over(up_to) + F.col("full_at") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    ranked = ranked.withColumn("total", total).withColumn("full", at_level <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return ranked.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", left / open_weight * F.col("weight")))).select(
        "source_no", "source", "source_size", "weight", "target")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: (slot, source_no, block, take), ``take`` being the words used of the block.

    A source stops exactly at its target.  The few slots that the points leave it short of come last.
    """
    spark = targets.sparkSession
    n_blocks = F.ceil(F.col("source_size") / block_words)
    whole, rest = F.floor(F.col("goal") / F.col("source_size")), F.pmod(F.col("goal"), F.col("source_size"))
    goals = (targets.filter("source_size > 0").withColumn("goal", F.round("target").cast("long"))
             .withColumn("n_blocks", n_blocks)
             .withColumn("n_slots", whole * F.col("n_blocks") + F.ceil(rest / block_words)))
    until = F.sum("n_slots").over(Window.orderBy("source_no"))
    every = F.sum("n_slots").over(Window.partitionBy())
    goals = cut_lineage(goals.withColumn("high", until / every).withColumn("low", F.col("high") - F.col("n_slots") / every))
    slots = goals.agg(F.sum("n_slots")).first()[0] or 0

    cells = goals.filter("n_slots > 0").select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    point = F.pmod((F.pmod(F.col("id"), F.lit(GOLDEN_SIZE)) + 1) * GOLDEN_STEP, F.lit(GOLDEN_SIZE)) / GOLDEN_SIZE
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn(
        "cell", F.floor(F.col("point") * CELLS))
    stretch = max(1, slots // stretch_count(slots))
    drawn = (points.join(cells, "cell").filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select("slot", "source_no", F.floor(F.col("slot") / stretch).alias("stretch"), F.lit(1).alias("one")))
    ranked = cut_lineage(with_running_total(drawn, "source_no", "stretch", ["slot"], "one", "rank")
                         .select("slot", "source_no", "rank"))

    drawn_per_source = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("drawn"))
    short = (goals.join(drawn_per_source, "source_no", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
             .filter(F.col("drawn") < F.col("n_slots"))
             .select((F.lit(slots) + F.col("source_no")).alias("slot"), "source_no",
                     F.explode(F.sequence(F.col("drawn"), F.col("n_slots") - 1)).alias("rank")))
    block = F.pmod(F.col("rank"), F.col("n_blocks"))
    before = F.floor(F.col("rank") / F.col("n_blocks")) * F.col("source_size") + block * block_words
    return (ranked.unionByName(short)
            .join(goals.select("source_no", "source_size", "goal", "n_blocks", "n_slots"), "source_no")
            .filter(F.col("rank") < F.col("n_slots"))
            .select("slot", "source_no", block.alias("block"),
                    F.least(F.lit(block_words), F.col("source_size") - block * block_words,
                            F.col("goal") - before).alias("take")))


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE_OF_INPUT, repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of every document: (doc_id, size, source_size, target, taken).

    ``size`` counts the words of ``text`` (runs without white space; null counts 0).  A null source
    is a source of its own, ordered last.  Documents without words take part with 0.  Rows that
    repeat a doc_id are separate documents.  An empty table gives no rows; the same rows give the
    same result in any order and partitioning.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, share, repeats))
    named = sized.withColumn("source_key", F.struct("source")).join(
        targets.select(F.struct("source").alias("source_key"), "source_no", "source_size", "target"), "source_key")
    stretches = stretch_count(sized.count())
    shuffled = named.select("doc_id", "source_no", "size", "source_size", "target",
                            F.xxhash64("doc_id", F.lit("order")).alias("order")).withColumn(
        "stretch", F.pmod("order", F.lit(stretches)))
    placed = with_running_total(shuffled, "source_no", "stretch", ["order", "doc_id", "size"], "size", "start")

    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.filter("size > 0").select("*", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block"))
    offset = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest(
        F.col("start"), F.col("block") * block_words)
    used = F.least(F.greatest(F.coalesce("take", F.lit(0)) - F.col("offset"), F.lit(0)), F.col("words"))
    taken = (pieces.withColumn("offset", offset).withColumn("words", words)
             .join(schedule(targets, block_words), ["source_no", "block"], "left")
             .groupBy("doc_id", "source_no", "start", "size", "source_size", "target")
             .agg(F.sum(used).cast("long").alias("taken")))
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    return taken.select(*columns).unionByName(
        named.filter("size = 0").withColumn("taken", F.lit(0).cast("long")).select(*columns))


def apply_mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE_OF_INPUT, repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` as the mix wants them: each row as often as it is taken, to the nearest whole copy, with all its columns.

    Rows are told apart by doc_id and text together, so rows without an id take part like any other, and rows that share
    an id but not their text are taken one by one.  Rows that repeat both are taken equally often.  A text without words
    is never taken.  An empty table gives no rows; other columns may have any name.
    """
    row = F.xxhash64("doc_id", "text")
    mixed = mix(docs.select(row.alias("doc_id"), "text", "source"), weights, share, repeats)
    copies = mixed.filter("taken > 0").groupBy(F.col("doc_id").alias("row")).agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    whole = docs.select(row.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return whole.join(copies.filter("copies > 0"), "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
