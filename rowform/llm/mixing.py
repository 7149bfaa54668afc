"""Mix sources to target weights, repeating small sources and thinning large ones.

Every source is cut into blocks by a hash of the row's id, which is also their
random order. A source's target decides how many times all its blocks are
drawn and which are drawn once more. A splitting tree then deals these exact
block quotas to the output shards: at each node a multivariate hypergeometric
draw decides how many blocks of each source go left, so every shard is a fair
sample without replacement. Shards take disjoint runs of each source's
permuted blocks, and rows are shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowform.llm.common import stored, words

#: Blocks that each source is cut into, whatever its size.
BLOCKS = 1024
#: Parts that each output shard is shuffled in, so that more tasks than shards can work.
SLICES = 1024
#: Rows of the block plan that may be broadcast; larger plans are joined by a shuffle.
BROADCAST_ROWS = 500_000


def share_targets(sizes: Sequence[float], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its own size; the excess is shared anew."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    rest = float(sum(sizes))
    while open_:
        rate = rest / sum(weights[i] for i in open_)
        full = [i for i in sorted(open_) if weights[i] * rate > most * sizes[i]]
        for i in full or sorted(open_):
            targets[i] = float(most * sizes[i]) if full else weights[i] * rate
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets, by repeated hypergeometric halving."""
    rng = np.random.default_rng(seed)

    def split(held: np.ndarray, leaves: int) -> list[np.ndarray]:
        if leaves == 1:
            return [held]
        left = leaves // 2
        drawn = rng.multivariate_hypergeometric(held, int(held.sum()) * left // leaves)
        return split(drawn, left) + split(held - drawn, leaves - left)

    return np.array(split(np.asarray(quotas, dtype=np.int64), shards))


def _fitting_blocks(blocks: Column, room: Column) -> Column:
    """The blocks, in their order, that still fit into ``room`` words when their turn comes."""
    start = F.struct(room.cast("double").alias("room"), F.array().cast("array<int>").alias("taken"))
    fits = lambda got, block: block["size"] <= got["room"]
    return F.aggregate(blocks, start, lambda got, block: F.struct(
        F.when(fits(got, block), got["room"] - block["size"]).otherwise(got["room"]).alias("room"),
        F.when(fits(got, block), F.concat(got["taken"], F.array(block["block"]))).otherwise(got["taken"]).alias("taken"),
    ))["taken"]


def _block(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BLOCKS)).cast("int")


def mix_plan(
    rows: DataFrame, weights: Sequence[float], most: int = 3, shards: int = 64, seed: int = 7
) -> tuple[DataFrame, int]:
    """For each source and block, its ``target`` and the list ``mix_shards`` of shards drawing it; and the row count.

    ``rows`` has ``source``, ``block`` and ``size``. Weights go to the sources
    by code point, NULL last, and repeat. The driver sees one row per source.
    """
    spark = rows.sparkSession
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("size").alias("size")), "mix-blocks")
    sources = blocks.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["source_size"] for r in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    passes = [min(most, int(t // s)) if s else 0 for t, s in zip(targets, sizes)]
    told = spark.createDataFrame(
        [(r["source"], s, t, p, float(t - p * s)) for r, s, t, p in zip(sources, sizes, targets, passes)],
        "source string, source_size long, target double, passes int, rest double",
    )
    held = blocks.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct(F.xxhash64("block", F.lit(seed)).alias("turn"), "block", "size"))).alias("blocks")
    )
    drawn = stored(
        told.alias("t").join(held.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")))
        .select("t.source", "source_size", "target", "passes", "blocks", _fitting_blocks(F.col("blocks"), F.col("rest")).alias("more"))
        .select("source", "source_size", "target", F.explode("blocks.block").alias("block"), "passes", "more")
        .withColumn("copies", F.least(F.lit(most), F.col("passes") + F.array_contains("more", F.col("block")).cast("int")))
        .drop("passes", "more"),
        "mix-draws",
    )
    quotas = {r["source"]: r["n"] for r in drawn.groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    ends = split_quotas(list(quotas.values()), shards, seed).cumsum(axis=0).T.tolist() if quotas else []
    runs = spark.createDataFrame(list(zip(quotas, ends)), "run_source string, ends array<long>")
    turn = Window.partitionBy("source").orderBy(F.xxhash64("block", "copy", F.lit(seed + 1)), "block", "copy")
    dealt = (
        drawn.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("turn", F.row_number().over(turn))
        .join(runs, F.col("source").eqNullSafe(F.col("run_source")))
        .select("source", "block", F.size(F.filter("ends", lambda end: end < F.col("turn"))).alias("mix_shard"))
        .groupBy("source", "block").agg(F.sort_array(F.collect_list("mix_shard")).alias("mix_shards"))
    )
    plan = (
        drawn.alias("d").join(dealt.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.block") == F.col("s.block")), "left")
        .select(F.col("d.source").alias("plan_source"), F.col("d.block").alias("plan_block"), "source_size", "target",
                F.coalesce("mix_shards", F.array().cast("array<int>")).alias("mix_shards"))
    )
    return stored(plan, "mix-plan"), len(sources) * BLOCKS


def draws(rows: DataFrame, plan: DataFrame, plan_rows: int) -> DataFrame:
    """Join every row to what the plan says about its block."""
    side = F.broadcast(plan) if plan_rows <= BROADCAST_ROWS else plan
    return rows.join(side, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("plan_block")))


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, shards: int = 64, seed: int = 7
) -> DataFrame:
    """The mix itself: every drawn copy of every row, dealt to output shards and shuffled within them.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; sizes are word counts.
    A row is drawn ``most`` times at most and keeps its columns. NULL and empty
    texts have size 0 and follow their block. An empty table gives an empty mix.
    """
    keyed = docs.select(F.struct("*").alias("doc"), "source", _block("doc_id", seed).alias("block"))
    sized = docs.select("source", _block("doc_id", seed).alias("block"), F.size(words(F.col("text"))).cast("long").alias("size"))
    plan, plan_rows = mix_plan(sized, weights, most, shards, seed)
    return (
        draws(keyed, plan, plan_rows)
        .select("doc", F.posexplode("mix_shards").alias("copy", "mix_shard"))
        .withColumn("turn", F.xxhash64("doc.doc_id", "copy", F.lit(seed)))
        .withColumn("slice", F.pmod("turn", F.lit(SLICES)))
        .repartition("mix_shard", "slice")
        .sortWithinPartitions("mix_shard", "slice", "turn")
        .select("doc.*")
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = stored(
        docs.select("doc_id", "source", _block("doc_id", 7).alias("block"), F.size(words(F.col("text"))).cast("long").alias("size")),
        "mix-sizes",
    )
    plan, plan_rows = mix_plan(rows, (1, 2, 3))
    return draws(rows, plan, plan_rows).select(
        "doc_id", "size", "source_size", "target", (F.size("mix_shards") * F.col("size")).alias("taken"), "mix_shards"
    )
