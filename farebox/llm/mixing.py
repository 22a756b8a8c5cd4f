"""Mixing sources to target weights.

Each source's documents stand in a pseudo-random order, cut into blocks of about equal
numbers of words.  A source's target fixes how many of its blocks the mix draws; beyond
its own size they come from a second pass over the same order.  A splitting tree deals the
blocks out: at each node, which of them go to the left half of the node's output shards is
a draw without replacement over all sources, so every shard gets its share of each source
by chance while the totals stay exact.  Documents then move to their shard and are shuffled
there.

Only DataFrame functions are used.  What is kept per source (size, target, the shard of
each block) is one row; the number of sources is taken to fit in one row of an array, as
is the number of blocks.  Documents are ordered within slices of a source, so a source
that holds most of the documents is no hot spot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import run_dir
from farebox.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
WORDS_PER_SHARD = 8_000_000
BLOCKS_PER_SHARD = 64
SLICE_BITS = 12
SEED = 17


def n_words(text: Column) -> Column:
    """Runs of characters other than blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Adds `rank` (by source, null last) and `target` to one row per `source` and `source_size`.

    The targets are in proportion to the weights and sum up to `share` of all words, but
    none is above MOST_REPEATS times its source; what is cut off goes to the others.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("rank", F.row_number().over(every) - 1)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(MOST_REPEATS))
    # From the source that reaches its limit first on: were it and all later ones within
    # their limits, this is what they would get for a unit of weight.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    level = (F.lit(float(share)) * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    held = ranked.withColumn("weight", weight).withColumn("most", most).withColumn("level", level)
    rate = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(all_rows)
    return held.withColumn("target", F.least(F.col("most"), F.coalesce(rate * F.col("weight"), F.col("most")))).drop("weight", "most", "level")


def _left_quotas(quotas: Column, left: Column, salt: Column) -> Column:
    """How many of each source's blocks are among `left` blocks drawn at random from all."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda s, q: s + q)
    zero = F.lit(0).cast("long")

    def draw(done: Column, _: Column) -> Column:
        chance = F.pmod(F.xxhash64(salt, done["seen"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
        taken = (chance * (total - done["seen"]) < left - done["drawn"]).cast("long")
        return F.struct((done["seen"] + 1).alias("seen"), (done["drawn"] + taken).alias("drawn"))

    def source(done: Column, quota: Column) -> Column:
        after = F.aggregate(F.array_repeat(F.lit(0), quota.cast("int")), F.struct(done["seen"].alias("seen"), done["drawn"].alias("drawn")), draw)
        return F.struct(after["seen"].alias("seen"), after["drawn"].alias("drawn"), F.concat(done["left"], F.array(after["drawn"] - done["drawn"])).alias("left"))

    start = F.struct(zero.alias("seen"), zero.alias("drawn"), F.array().cast("array<bigint>").alias("left"))
    return F.aggregate(quotas, start, source, lambda done: done["left"])


def deal_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each source `rank`, the shard of each of its `blocks`, as the array `shard_of`."""
    nodes = sources.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "blocks"))), lambda s: s["blocks"]).alias("quotas")).select(F.lit(0).alias("first"), F.lit(shards).alias("n"), "quotas")
    width = shards
    while width > 1:
        half = (F.col("n") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q)
        drawn = nodes.withColumn("left", _left_quotas(F.col("quotas"), F.floor(total * half / F.col("n")), F.concat_ws(":", F.lit(seed), "first", "n")))
        rest = F.zip_with("quotas", "left", lambda q, taken: q - taken)
        sides = F.array(
            F.struct(F.col("first"), half.alias("n"), F.col("left").alias("quotas")),
            F.struct((F.col("first") + half).alias("first"), (F.col("n") - half).alias("n"), rest.alias("quotas")),
        )
        nodes = drawn.select(F.inline(sides)).where("n > 0")
        width = (width + 1) // 2
    owned = nodes.select(F.col("first").alias("shard"), F.posexplode("quotas").alias("rank", "quota"))
    runs = F.array_sort(F.collect_list(F.struct("shard", "quota")))
    return owned.groupBy("rank").agg(F.flatten(F.transform(runs, lambda r: F.array_repeat(r["shard"], r["quota"].cast("int")))).alias("shard_of"))


def mix_plan(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", keep: Sequence[str] | None = None, words_per_shard: int = WORDS_PER_SHARD, blocks_per_shard: int = BLOCKS_PER_SHARD, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document.

    Returns `document` (a struct of the columns `keep`, all by default), `size` in words,
    `source_size`, `target` and `copies`: shard and words of each copy taken.  A source
    gives exactly its target in whole words, so one document of it may be cut.  Equal
    seeds give equal mixes.  Documents without words are never taken; repeated rows are
    documents of their own, and documents without a source are a source.  The number of
    shards follows from the size of the mix, so a task's share doesn't grow with it.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "mix")
    column = lambda name: F.col(f"`{name}`")
    source_key = F.coalesce(F.concat(F.lit("="), column(source)), F.lit(""))
    sized = docs.select(
        F.struct(*[column(c) for c in keep or docs.columns]).alias("document"),
        column(source).alias("source"),
        source_key.alias("source_key"),
        n_words(column(text)).alias("size"),
        F.xxhash64(F.lit(seed), column(doc_id), column(text)).alias("order"),
    ).withColumn("slice", F.shiftrightunsigned("order", 64 - SLICE_BITS))

    # Both tables are stored, so Spark knows their size when it chooses how to join them.
    sized.groupBy("source", "source_key", "slice").agg(F.sum("size").alias("slice_size")).write.parquet(f"{work}/slices")
    slices = spark.read.parquet(f"{work}/slices")
    shards = int(SHARE * (slices.agg(F.sum("slice_size")).first()[0] or 0) // words_per_shard) + 1
    targets = source_targets(slices.groupBy("source", "source_key").agg(F.sum("slice_size").alias("source_size")))
    share = F.col("target") / F.greatest(F.sum("target").over(Window.partitionBy()), F.lit(1.0))
    blocks = F.when(F.col("quota") > 0, F.greatest(F.lit(1), F.round(share * shards * blocks_per_shard))).otherwise(0).cast("long")
    sources = targets.withColumn("quota", F.round("target").cast("long")).withColumn("blocks", blocks)
    sources.join(deal_blocks(sources, shards, seed), "rank").drop("rank", "source").write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")

    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source_key", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy("source_key", "slice").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["source_key", "slice"]).join(sources, "source_key")

    def copy(times: int) -> Column:
        start = F.col("source_size") * times + F.col("slice_start") + F.col("before")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - start))
        block = F.floor(start * F.col("blocks") / F.greatest("quota", F.lit(1)))
        return F.struct(F.get("shard_of", block.cast("int")).alias("shard"), words.alias("words"))

    copies = F.filter(F.array(*[copy(times) for times in range(MOST_REPEATS)]), lambda c: c["words"] > 0)
    return placed.select("document", "size", "source_size", "target", copies.alias("copies"), "order")


def mixed(docs: DataFrame, text: str = "text", words_per_shard: int = WORDS_PER_SHARD, seed: int = SEED) -> DataFrame:
    """The mix itself: the documents' columns and `shard`, each shard whole in one partition and shuffled.

    If the documents have a column `shard` of their own, the added one gets underscores behind its name.
    """
    shard = "shard"
    while shard in docs.columns:
        shard += "_"
    plan = mix_plan(docs, text=text, words_per_shard=words_per_shard, seed=seed)
    taken = plan.select("document", "size", "order", F.posexplode("copies").alias("copy", "taken"))
    pieces = F.regexp_extract_all(F.col("document")[text], F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.when(F.col("taken.words") == F.col("size"), F.col("document")[text]).otherwise(F.array_join(F.slice(pieces, F.lit(1), F.col("taken.words").cast("int")), ""))
    document = F.struct(*[(cut if c == text else F.col("document")[c]).alias(c) for c in docs.columns])
    rows = taken.select(document.alias("document"), F.col("taken.shard").alias("shard"), F.xxhash64("order", "copy").alias("place"))
    return rows.repartition("shard").sortWithinPartitions("shard", "place").select("document.*", F.col("shard").alias(shard))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes."""
    plan = mix_plan(spark.read.parquet(table_path(tables_dir, "documents")), keep=["doc_id"])
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda words, c: words + c["words"])
    return plan.select("document.doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("copies", lambda c: c["shard"]).alias("shards"))
