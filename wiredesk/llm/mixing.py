"""Weighted mixing of sources into shards that each resemble a random sample of the whole mix.

A source's documents, in a seeded order and repeated for further epochs, form one stream truncated
at its target size. The stream is split into blocks, so every source has an exact block quota. A
binary tree splits the quotas among the shards by multivariate hypergeometric sampling, each shard
takes its own range of each source's permuted blocks, and rows are shuffled within the shard.

Planning uses only document keys and sizes. Documents are never split.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from wiredesk.llm.columns import make_struct, text_or_empty, split_words
from wiredesk.operators.skew import lookup_join
from wiredesk.session import parallelism
from wiredesk.sources.files import materialise

_LEVELS_PER_SHUFFLE = 10
_SWAP_STEPS = 64
_NODES = "first long, shards long, stream string, start long, quota long"
# NumPy's hypergeometric sampler requires a population smaller than this.
_MAX_BLOCKS = 10**9


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: ``sizes`` per row, ``targets`` per source, and ``draws`` per sampled copy.

    A document's ``key`` is a struct of its id, its source and a hash of its text.
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return ``id``, ``size``, ``source_size``, ``target`` and words ``taken`` for each row."""
        copy_counts = self.draws.groupBy("key").agg(count("*").alias("copies"))
        joined = lookup_join(self.sizes, self.targets, "stream").join(
            copy_counts, "key", "left"
        )
        sampled_words = (zeroifnull("copies") * col("size")).alias("taken")
        return joined.select("key.id", "size", "source_size", "target", sampled_words)


@dataclass(frozen=True)
class Mixer:
    """Allocates ``budget`` times the total word count across sources, by weight.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed to the
    others by weight. Each source's word count is within half a document of its target. A mix is
    limited to a billion blocks, so increase ``block_words`` for more than two trillion words. The
    result is deterministic for a given ``seed``, regardless of input partitioning.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"
    text_col: str = "text"

    def plan(self, docs: DataFrame, weights: DataFrame) -> MixPlan:
        """Sample documents and assign them to shards. ``weights`` has ``source`` and ``weight``.

        Null is a valid source and a valid id. Sources without a positive weight and documents
        without words (including null text) are never sampled. Different texts with the same id are
        separate documents. Rows with the same id, source and text are sampled together as one
        document of their summed size, and duplicate weights for a source are summed. Other columns
        are ignored, and empty input returns an empty plan.
        """
        word_count = F.size(split_words(text_or_empty(self.text_col)))
        sizes = docs.select(
            self._key(), word_count.cast("long"), _source_join_key(col(self.source_col))
        )
        sizes = materialise(sizes.toDF("key", "size", "stream"), "sizes")
        targets = self._targets(sizes, weights)
        doc_sizes = sizes.groupBy("key", "stream").agg(F.sum("size").alias("size"))
        draws = self._blocks(doc_sizes, targets).join(
            self._shards(targets), ["stream", "block"]
        )
        return MixPlan(sizes, targets, draws.select("key", "epoch", "shard"))

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the sampled copies as ``shard``, ``epoch`` and the full ``document`` struct.

        Each shard is contained in one partition, in shuffled order.
        """
        draws = materialise(self.plan(docs, weights).draws, "draws")
        keyed_docs = docs.select(self._key(), struct("*")).toDF("key", "document")
        return (
            keyed_docs.join(draws, "key")
            .repartition("shard")
            .sortWithinPartitions("shard", xxhash64(lit(self.seed), "epoch", "key"))
            .select("shard", "epoch", "document")
        )

    def _key(self) -> Column:
        text_hash = xxhash64(text_or_empty(self.text_col))
        return make_struct(
            id=col(self.id_col), source=col(self.source_col), version=text_hash
        )

    def _targets(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute source targets by water-filling: uncapped sources absorb the remaining budget."""
        weights = (
            weights.groupBy(_source_join_key(col("source")))
            .sum("weight")
            .toDF("stream", "weight")
        )
        sources = sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
        sources = sources.join(weights.where("weight > 0"), "stream", "left")
        sources = materialise(sources, "sources")
        weight = col("weight").cast("double")
        cap = col("source_size") * float(self.max_epochs)
        scale = 0.0
        while True:
            is_capped = weight * scale >= cap
            remaining = self.budget * F.sum("source_size") - F.sum(
                when(is_capped, cap).otherwise(0)
            )
            next_scale = sources.agg(
                remaining / F.sum(when(~is_capped, weight))
            ).first()[0]
            if next_scale is None or next_scale <= scale:
                return sources.withColumn(
                    "target", least(zeroifnull(weight) * scale, cap)
                )
            scale = next_scale

    def _blocks(self, sizes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return each copy whose midpoint is below its source's target, with its ``block``."""
        # Compute cumulative sums per hash range, so that no source is sorted by a single task.
        range_bits = (4 * parallelism(sizes.sparkSession)).bit_length()
        sort_key = xxhash64(lit(self.seed), "key")
        bucketed = sizes.where("size > 0").withColumn(
            "range", shiftright(sort_key, 64 - range_bits)
        )
        stream_cumsum = F.sum("words").over(
            Window.partitionBy("stream").orderBy("range")
        )
        range_offsets = (
            bucketed.groupBy("stream", "range")
            .agg(F.sum("size").alias("words"))
            .join(targets, "stream")
            .withColumn("earlier", stream_cumsum - col("words"))
        )
        range_cumsum = F.sum("size").over(
            Window.partitionBy("stream", "range").orderBy(sort_key, "key")
        )
        midpoint = col("middle") + col("epoch") * col("source_size")
        return (
            bucketed.join(range_offsets, ["stream", "range"])
            .withColumn("middle", col("earlier") + range_cumsum - col("size") / 2)
            .withColumn("epoch", explode(sequence(lit(0), lit(self.max_epochs - 1))))
            .where(midpoint < col("target"))
            .select(
                "key",
                "epoch",
                "stream",
                floor(midpoint / self.block_words).alias("block"),
            )
        )

    def _shards(self, targets: DataFrame) -> DataFrame:
        """Assign every ``block`` of every stream to a ``shard``."""
        n_blocks = ceil(col("target") / self.block_words).alias("blocks")
        quotas = targets.select("stream", n_blocks).where("blocks > 0")
        total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
        if total_blocks >= _MAX_BLOCKS:
            raise ValueError(
                f"{total_blocks} blocks are too many for one mix; raise block_words."
            )
        n_shards = max(1, math.ceil(total_blocks / self.shard_blocks))
        nodes = quotas.selectExpr(
            "0L AS first",
            f"{n_shards}L AS shards",
            "stream",
            "0L AS start",
            "blocks AS quota",
        )
        for _ in range(math.ceil(math.log2(n_shards) / _LEVELS_PER_SHUFFLE)):
            nodes = nodes.groupBy("first").applyInArrow(
                lambda n: _split_node(n, self.seed), _NODES
            )
        draw = explode(sequence("start", col("start") + col("quota") - 1))
        draws = lookup_join(materialise(nodes, "quotas"), quotas, "stream").withColumn(
            "draw", draw
        )
        block = _permute_index(
            col("draw"), col("blocks"), xxhash64(lit(self.seed), "stream")
        )
        return draws.select("stream", block.alias("block"), col("first").alias("shard"))


def _source_join_key(source: Column) -> Column:
    """Return a non-null join key for the source."""
    return to_json(array(source.cast("string")))


def _split_node(node: pa.Table, seed: int) -> pa.Table:
    """Recursively split a tree node (one row per source) up to ``_LEVELS_PER_SHUFFLE`` levels."""
    node = node.sort_by("stream")

    def split(
        first_shard: int,
        n_shards: int,
        start: np.ndarray,
        quota: np.ndarray,
        levels: int,
    ) -> Iterator[pa.Table]:
        if n_shards == 1 or levels == 0:
            shard_range = {
                "first": np.full(len(quota), first_shard),
                "shards": np.full(len(quota), n_shards),
            }
            allocation = {"stream": node["stream"], "start": start, "quota": quota}
            yield pa.table(shard_range | allocation).filter(quota > 0)
            return
        half = n_shards // 2
        rng = np.random.default_rng([seed, first_shard, n_shards])
        left = rng.multivariate_hypergeometric(
            quota, int(quota.sum()) * half // n_shards
        )
        yield from split(first_shard, half, start, left, levels - 1)
        yield from split(
            first_shard + half, n_shards - half, start + left, quota - left, levels - 1
        )

    shard_range = (node["first"][0].as_py(), node["shards"][0].as_py())
    allocation = (node["start"].to_numpy(), node["quota"].to_numpy())
    return pa.concat_tables(split(*shard_range, *allocation, _LEVELS_PER_SHUFFLE))


def _permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed swap-or-not permutation of ``range(size)`` (Hoang, Morris and Rogaway, 2012).

    Each round pairs up all positions, and a hash shared by each pair decides whether they swap.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        pair_hash = xxhash64(key, step, greatest(position, partner))
        return when(pair_hash < 0, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SWAP_STEPS)), index, swap_or_not)
