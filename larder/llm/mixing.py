"""Mix sources to target weights and deal the mix onto output shards.

Every source is cut into blocks by a seeded hash of its documents, so that a
block is a random draw. A source gives as many whole passes over its blocks as
its target asks for, and then a part of one more. The blocks are dealt onto the
output shards by a splitting tree: at each node, the blocks of all sources that
the node holds are divided between its two halves by one draw from the
multivariate hypergeometric distribution, until each leaf (a shard) has an exact
quota of every source. Each shard works out its own path, with random numbers
seeded by node, so no task and no driver holds the whole deal.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.scratch import stored
from larder.llm.text import whole_rows, word_count

SHARD_WORDS = 20_000_000
# Documents that are tried one by one to hit a source's target.
CLOSING_DOCS = 4096
SEED = 17


@dataclass(frozen=True)
class Share:
    """What the mix takes of one source."""

    source: str | None
    docs: int
    size: int
    target: float
    passes: int
    rest: float
    blocks: int
    closing_from: int
    closing_to: int


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...]) -> dict[str | None, float]:
    """Weights for sources in code point order, null last, from a repeating list."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float,
            max_repeats: float) -> dict[str | None, float]:
    """Split ``share`` times the total size by weight.

    No source goes beyond ``max_repeats`` times its size; what it can't give is
    shared again, by weight, among those that still can.
    """
    left, result, free = share * sum(sizes.values()), {}, list(sizes)
    while free:
        unit = left / (sum(weights[s] for s in free) or 1)
        full = [s for s in free if weights[s] * unit >= max_repeats * sizes[s]]
        if not full:
            result |= {s: weights[s] * unit for s in free}
            break
        for s in full:
            result[s] = float(max_repeats * sizes[s])
            left -= result[s]
        free = [s for s in free if s not in result]
    return result


def mix_sources(docs: DataFrame, weights: Callable[[list], dict], share: float = 1.0, max_repeats: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                carry: list[str] | None = None, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Draw a mix of ``share`` times the corpus, in words, by source weight.

    ``weights`` gets the sources and returns a weight for each. Returns one row
    per input row: ``doc`` (a struct of the ``carry`` columns, by default all),
    ``size``, ``source_size``, ``target`` (of its source), ``draw`` (a random number
    fixed by its identifier) and ``shards``, the output shard of each copy that
    the mix takes (empty if it takes none).

    Documents are taken whole, none more than ``max_repeats`` (rounded up)
    times. The same input gives the same mix. A null source is a source of its
    own, a null text has no words, repeated rows count each, and an empty table
    gives an empty mix. One summary row per source passes through the driver.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        whole_rows(carry or docs.columns), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.lit(SEED), F.col(id_col)).alias("draw")), "sizes")
    sums = rows.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("size"))
    plan = _plan({r["source"]: (r["docs"], r["size"]) for r in sums.collect()}, weights, share, max_repeats)
    shares = spark.createDataFrame(
        [(k, s.source, s.size, s.target, s.passes, s.blocks, s.closing_from, s.closing_to)
         for k, s in enumerate(plan)],
        "k int, source string, source_size long, target double, passes int, blocks int, closing_from int, "
        "closing_to int")

    rows = (rows.join(F.broadcast(shares), rows["source"].eqNullSafe(shares["source"]))
            .drop("source").withColumn("block", F.pmod("draw", "blocks").cast("int")))
    # Both are small beside the documents, which then needn't move.
    chosen = stored(_close(rows, plan), "closing")
    dealt = stored(_deal(spark, plan, shard_words), "dealt_blocks")
    extra = (F.col("block") < F.col("closing_from")) | F.col("chosen").isNotNull()
    return (rows.join(chosen, "row", "left").join(dealt, ["k", "block"], "left")
            .select("doc", "size", "source_size", "target", "draw",
                    F.coalesce(F.slice("shards", F.lit(1), F.col("passes") + extra.cast("int")),
                               F.array().cast("array<int>")).alias("shards")))


def _plan(sums: dict, weights: Callable[[list], dict], share: float, max_repeats: float) -> list[Share]:
    """Blocks and passes of each source, in code point order, null last.

    A source of n documents has about sqrt(n) blocks of sqrt(n) documents, so
    that both stay small beside the source.
    """
    target = targets({s: size for s, (_, size) in sums.items()}, weights(list(sums)), share, max_repeats)
    plan = []
    for s in sorted(sums, key=lambda s: (s is None, s or "")):
        n, size = sums[s]
        blocks = math.isqrt(n - 1) + 1
        passes = int(target[s] // size) if size else 0
        rest = target[s] - passes * size
        near, span = int(blocks * rest / size) if size else 0, -(-CLOSING_DOCS * blocks // n)
        plan.append(Share(s, n, size, target[s], passes, rest, blocks, max(0, near - span),
                          min(blocks, near + span) if rest > 0 else 0))
    return plan


def _close(rows: DataFrame, plan: list[Share]) -> DataFrame:
    """Rows of the closing blocks that the last, partial pass takes.

    What the blocks before them hold is taken whole; then single documents are
    added until the source's target is met as nearly as they allow.
    """
    before = {r["k"]: r["size"] for r in rows.where("block < closing_from").groupBy("k")
              .agg(F.sum("size").alias("size")).collect()}
    gaps = {k: s.rest - before.get(k, 0) for k, s in enumerate(plan)}

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "row"])
        gap, size = gaps[int(group["k"].iloc[0])], group["size"].to_numpy()
        taken = np.cumsum(size) <= gap
        gap -= size[taken].sum()
        others = np.flatnonzero(~taken)
        for i in others[np.argsort(-size[others], kind="stable")]:
            if size[i] <= gap:
                taken[i], gap = True, gap - size[i]
        open_ = np.flatnonzero(~taken)
        if len(open_) and size[open_].min() < 2 * gap:
            taken[open_[np.argmin(size[open_])]] = True
        return group.loc[taken, ["row"]].assign(chosen=True)

    near = rows.where("block >= closing_from and block < closing_to").select("k", "row", "draw", "size")
    return near.groupBy("k").applyInPandas(choose, "row long, chosen boolean")


def _deal(spark, plan: list[Share], shard_words: int) -> DataFrame:
    """``k`` (the source's place in the plan), ``block`` and ``shards``: where each pass of the block goes."""
    quota = np.array([s.blocks * s.passes + s.closing_to for s in plan], dtype=np.int64)
    blocks = [s.blocks for s in plan]
    shards = max(1, math.ceil(sum(s.target for s in plan) / shard_words))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_quota(quota, shards, int(shard))
                for k in np.flatnonzero(count):
                    unit = np.arange(first[k], first[k] + count[k])
                    yield pd.DataFrame({"k": k, "block": unit % blocks[k], "turn": unit // blocks[k], "shard": shard})

    dealt = spark.range(shards).mapInPandas(leaves, "k int, block int, turn int, shard int")
    return dealt.groupBy("k", "block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("shards"))


def shard_quota(quota: np.ndarray, shards: int, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every source that one shard gets."""
    low, high, first, count = 0, shards, np.zeros_like(quota), quota
    while high - low > 1 and count.sum():
        middle = (low + high) // 2
        part = int(count.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([SEED, low, high]).multivariate_hypergeometric(count, part, method="marginals")
        if shard < middle:
            high, count = middle, left
        else:
            low, first, count = middle, first + left, count - left
    return first, count


def write_order(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each copy taken, shard by shard, in random order within a shard."""
    copies = mixed.select("doc", "draw", F.posexplode("shards").alias("copy", "shard"))
    return (copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("draw", "copy", "shard"))
            .select("doc.*"))
