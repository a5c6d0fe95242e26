"""Mixing sources to target weights with exact quotas.

Every source gets a number of words it should contribute. Its documents are put
in random order and cut into blocks; a source that should contribute more words
than it has is read again from the start, up to three times. A splitting tree
then deals the blocks out to the output shards: each node draws how many blocks
of every source go to its left half from a multivariate hypergeometric
distribution, so every shard has the mix it would get from shuffling all blocks,
while only counts are handled. Inside a shard the documents are shuffled.

Everything is DataFrame expressions. All random choices are hashes of a seed, so
a rerun gives the same mix.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import staged
from rivulet.sources.tables import load

#: A document and a source are read at most so many times.
MOST_REPEATS = 3

#: Words of a block and blocks of an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 32_768, 128

#: The random order is cut into 2 ** SLICE_BITS ranges that are summed up on their own, per source.
SLICE_BITS = 10


def source_targets(sized: DataFrame) -> DataFrame:
    """Words each source should contribute: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share
    the words of all documents. A source stops at three times its size, and the
    rest is shared again by weight among those still below. Sources are
    therefore taken in the order in which they fill up.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    most = MOST_REPEATS * F.col("source_size")
    by_fill = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) \
        / F.sum("weight").over(onwards)
    levels = ranked.withColumn("fills_at", most / F.col("weight")).withColumn("level", level)
    # The first source that doesn't fill up sets the level of all that follow.
    open_level = F.min_by("level", F.when(F.col("fills_at") >= F.col("level"), F.col("fills_at"))).over(everything)
    full = F.col("fills_at") < F.coalesce("open_level", F.lit(float("inf")))
    return levels.withColumn("open_level", open_level).select(
        "source", "source_size",
        F.when(full, most.cast("double")).otherwise(F.col("weight") * F.col("open_level")).alias("target"))


def chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def drawn(population: Column, marked: Column, draws: Column, *seed: Column) -> Column:
    """How many of ``draws`` from ``population`` blocks are among its ``marked`` ones.

    A hypergeometric number. Starting from the most likely value, outcomes are
    visited outwards with their relative probabilities, and each takes the
    place of the choice so far with its share of the sum so far. Outcomes
    beyond twelve standard deviations have no measurable probability.
    """
    low, high = F.greatest(F.lit(0), draws + marked - population), F.least(marked, draws)
    mode = F.least(high, F.greatest(low, F.floor((draws + 1) * (marked + 1) / (population + 2)).cast("long")))
    share = marked / F.greatest(population, F.lit(1))
    reach = F.ceil(12 * F.sqrt(draws * share * (1 - share) + 1)).cast("long")

    def state(total, up, down, choice):
        return F.struct(total.alias("total"), up.alias("up"), down.alias("down"), choice.alias("choice"))

    def visit(s: Column, step: Column) -> Column:
        above, below = mode + step, mode - step
        # Ratios of neighbouring outcomes; one outside the possible range gets 0.
        up = F.when(above > high, 0.0).otherwise(
            s.up * (marked - above + 1) * (draws - above + 1) / (above * (population - marked - draws + above)))
        down = F.when(below < low, 0.0).otherwise(
            s.down * (below + 1) * (population - marked - draws + below + 1) / ((marked - below) * (draws - below)))
        total = s.total + up + down
        dice = chance(*seed, step) * total
        return state(total, up, down, F.when(dice < up, above).when(dice < up + down, below).otherwise(s.choice))

    start = state(F.lit(1.0), F.lit(1.0), F.lit(1.0), mode)
    return F.aggregate(F.sequence(F.lit(1).cast("long"), reach), start, visit, lambda s: s.choice)


def left_share(quotas: Column, draws: Column, *seed: Column) -> Column:
    """Deal ``draws`` blocks from all sources: the blocks taken of each source, in their order."""

    def deal(s: Column, quota: Column) -> Column:
        taken = drawn(s.population, quota, s.draws, *seed, F.size(s.taken))
        return F.struct((s.population - quota).alias("population"), (s.draws - taken).alias("draws"),
                        F.concat(s.taken, F.array(taken)).alias("taken"))

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    start = F.struct(total.alias("population"), draws.alias("draws"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(quotas, start, deal, lambda s: s.taken)


def split_blocks(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """Which shard gets each block: ``source``, ``block``, ``shard``.

    ``targets`` has a row per source with its number of ``blocks``. Halving the
    range of shards again and again takes log2(shards) steps, each a projection
    over one row per node.
    """
    listed = targets.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("s"))
    nodes = listed.select(F.col("s.source").alias("sources"), F.col("s.blocks").alias("quotas"),
                          F.lit(0).alias("first"), F.lit(shards).alias("width"))
    for _ in range((shards - 1).bit_length()):
        half = F.floor(F.col("width") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        to_left = F.round(total * half / F.col("width")).cast("long")
        dealt = nodes.withColumn("left", left_share(F.col("quotas"), to_left, F.lit(seed), F.col("first"), F.col("width")))
        right = F.zip_with("quotas", "left", lambda q, x: q - x)
        halves = F.array(F.struct(F.col("left").alias("quotas"), F.col("first"), half.alias("width")),
                         F.struct(right.alias("quotas"), (F.col("first") + half).alias("first"),
                                  (F.col("width") - half).alias("width")))
        nodes = dealt.select("sources", F.explode(halves).alias("node")).select("sources", "node.*").filter("width > 0")
    quotas = nodes.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("q")) \
        .select("shard", F.col("q.sources").alias("source"), F.col("q.quotas").alias("quota"))
    end = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    return quotas.withColumn("end", end).filter("quota > 0").select(
        "source", F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("block"), "shard")


def in_random_order(sized: DataFrame, seed: int) -> DataFrame:
    """Add ``before``: the words of the same source that precede the document in random order.

    Sums per slice of the random order are carried forward first, so a source
    that holds most documents is still handled by many tasks.
    """
    placed = sized.withColumn("order", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key", "copy"), 1)) \
        .withColumn("slice", F.shiftright("order", 63 - SLICE_BITS).cast("int"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("in_source"), F.col("slice").alias("in_slice"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("slice_before"))
    inside = Window.partitionBy("source", "slice").orderBy("order", "row_key", "copy") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice"))
    return summed.join(slices, same).select(*sized.columns, (F.col("slice_before") + F.col("inside")).alias("before"))


def row_key(docs: DataFrame) -> Column:
    """128 bits that name a row by all its columns, so that a rerun finds it again.

    Ids may be null or repeated. Hashes skip nulls, so these are told apart by flags.
    """
    parts = [part for c in docs.columns for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``row_key`` and ``copy`` of every row.

    Each row is a document of its own, whatever its id. Rows alike in every
    column share a key and are numbered by ``copy``.
    """
    count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    columns = ["doc_id", "source", "size", "row_key"]
    return docs.select("doc_id", F.col("source").cast("string"), F.coalesce(count, F.lit(0)).cast("long").alias("size"),
                       row_key(docs).alias("row_key")) \
        .groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")) \
        .select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))


def mix(docs: DataFrame, seed: int = 10, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix: one row for each time a document is taken.

    Columns: ``doc_id``, ``source``, ``size``, ``repeat`` (from 0), ``words``
    (the first words of the document that are taken: all but for the one
    document per source at which its target is reached), ``shard``, ``place`` in
    the shard, and ``row_key`` and ``copy`` as in ``sizes``. A document without words is never taken. A null
    source is a source of its own. An empty table gives an empty mix.
    """
    sized = staged(sizes(docs), "sizes")
    targets = staged(source_targets(sized), "targets")
    return mix_sized(sized, targets, seed, block_words, shard_blocks)


def mix_sized(sized: DataFrame, targets: DataFrame, seed: int, block_words: int, shard_blocks: int) -> DataFrame:
    """``mix`` from the tables of document sizes and source targets."""
    wanted = F.round("target").cast("long")
    quotas = targets.select("source", "source_size", wanted.alias("wanted"),
                            F.ceil(wanted / block_words).cast("long").alias("blocks"))
    blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    shard_of = split_blocks(quotas, max(1, ceil(blocks / shard_blocks)), seed)
    ordered = in_random_order(sized.filter("size > 0"), seed).join(
        quotas.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
    start = F.col("repeat") * F.col("source_size") + F.col("before")
    taken = ordered.withColumn("repeat", F.explode(F.array(*[F.lit(i) for i in range(MOST_REPEATS)]))) \
        .withColumn("words", F.least("size", F.col("wanted") - start)).filter("words > 0") \
        .withColumn("block", F.floor(start / block_words).cast("long")) \
        .select("doc_id", "source", "size", "repeat", "words", "block", "row_key", "copy")
    shards = shard_of.select(F.col("source").alias("of_source"), F.col("block").alias("of_block"), "shard")
    dealt = taken.join(shards, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
    taking = ["row_key", "copy", "repeat"]
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "shard", *taking), *taking)
    return dealt.select("doc_id", "source", "size", "repeat", "words", "shard",
                        (F.row_number().over(shuffled) - 1).alias("place"), "row_key", "copy")


def mixed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of the ``documents`` table takes of each document."""
    sized = staged(sizes(load(spark, folder, "documents")), "sizes")
    targets = staged(source_targets(sized), "targets")
    taken = mix_sized(sized, targets, 10, BLOCK_WORDS, SHARD_BLOCKS).groupBy("row_key", "copy").agg(
        F.sum("words").alias("taken"))
    of_source = targets.withColumnRenamed("source", "of_source")
    return sized.join(of_source, F.col("source").eqNullSafe(F.col("of_source"))) \
        .join(taken, ["row_key", "copy"], "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def mixed_documents(docs: DataFrame, seed: int = 10) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, in the columns of ``docs``.

    A document taken twice appears twice. The document at which a source reaches
    its target is taken whole, so a source exceeds it by less than one document.
    """
    key = "_".join(["row_key", *docs.columns])  # unlike any column of docs
    taken = mix(docs, seed).select(F.col("row_key").alias(key))
    # Rows that share a key are alike, so one of them stands for all copies taken.
    once = docs.withColumn(key, row_key(docs)).dropDuplicates([key])
    return once.join(taken, key).select(*docs.columns)
