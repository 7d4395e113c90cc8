"""Detect near-duplicate texts with SimHash, using pigeonhole blocking to find all close pairs.

If two fingerprints differ in at most d bits and are split into b blocks, at least b - d blocks are
equal. Each combination of b - d blocks is therefore a join key, and every close pair matches on at
least one key (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wiredesk.llm.columns import text_or_empty
from wiredesk.llm.groups import spanning_forest_edges, with_component_ids
from wiredesk.operators.graph import merge_roots
from wiredesk.operators.skew import lookup_join
from wiredesk.sources.files import materialise

_BITS = 64
_HASH_BATCH_SIZE = 1 << 16
_EXPECTED_BUCKET_SIZE = 128
_MAX_KEY_BLOCKS = 4


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming distance between near duplicates.

    ``chunk_size`` roughly caps how many of a bucket's fingerprints are compared at once. Larger
    buckets are split into chunks and all chunk pairs are compared, so the result is unaffected.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    chunk_size: int = 1024

    def fingerprint(self, text: Column) -> Column:
        """Return the bits set in over half of the shingles' XXH64 hashes, as a signed long.

        Text is split on ASCII whitespace and A-Z is lowercased. A text with too few words forms
        a single shingle, and a text with no words has fingerprint zero.
        """

        @arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            fingerprints = [
                self._of(text.as_py() or b"") for text in texts.cast(pa.large_binary())
            ]
            return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

        return simhash(text)

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest connected id).

        Null text is treated as empty. Duplicate rows and ids are preserved, each matched on its own
        text. A component's id is null only if all its ids are null. Other columns are ignored, and
        empty input returns no rows. Fingerprints are deduplicated before comparison.
        """
        fingerprint = self.fingerprint(text_or_empty(text_col))
        fingerprints = materialise(
            docs.select(id_col, fingerprint).toDF("id", "node"), "fingerprints"
        )
        nodes = materialise(
            fingerprints.groupBy("node").agg(F.min("id").alias("first_id")), "classes"
        )
        components = with_component_ids(nodes, self._links(nodes.select("node")))
        labelled = lookup_join(fingerprints, components.drop("first_id"), "node")
        result = labelled.select("id", "node", "component_id")
        return result.toDF(id_col, "fingerprint", "component_id")

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep the row with the smallest id (nulls first) in each group, with all its columns."""
        # The text hash distinguishes rows that share an id. Cast the key to the type it has when
        # read back from Parquet, so that the join and dropDuplicates share one shuffle.
        id_type = docs.schema[id_col].dataType.simpleString()
        key = struct(id_col, xxhash64(text_col)).cast(
            f"struct<id {id_type}, version long>"
        )
        keyed = docs.select(key, text_col, struct("*")).toDF("key", "text", "row")
        canonical_keys = (
            self.groups(keyed, "key").where("key = component_id").select("key")
        )
        return (
            keyed.join(canonical_keys, "key", "left_semi")
            .dropDuplicates(["key"])
            .select("row.*")
        )

    def _of(self, text: bytes) -> int:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(self.seed))
        bit_votes = np.zeros(_BITS, np.int64)
        for batch in batched(hashes, _HASH_BATCH_SIZE):
            bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(
                -1, _BITS
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
        return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little")

    def _links(self, nodes: DataFrame) -> DataFrame:
        """Return enough verified edges between distinct fingerprints to connect all close pairs."""
        masks = build_block_masks(self.max_distance, nodes.count())
        keys = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
        keyed = nodes.select("node", explode(array(*keys)).alias("bucket"))
        chunk_counts = keyed.groupBy("bucket").agg(
            ceil(count("*") / self.chunk_size).alias("chunks")
        )
        oversized_buckets = materialise(
            chunk_counts.where("chunks > 1"), "crowded-buckets"
        )
        chunks = (
            lookup_join(keyed, oversized_buckets, "bucket", "left")
            .fillna({"chunks": 1})
            .groupBy(
                "bucket", "chunks", pmod(xxhash64("node"), "chunks").alias("chunk")
            )
            .agg(collect_list("node").alias("prints"))
            .where("chunks > 1 OR size(prints) > 1")
        )
        high_chunk = explode(sequence("chunk", col("chunks") - 1))
        low_chunk = explode(sequence(lit(0), "chunk"))
        join_keys = ["bucket", "low_chunk", "high_chunk"]
        left = chunks.select("bucket", "chunk", high_chunk, "prints").toDF(
            *join_keys, "left"
        )
        right = chunks.select("bucket", low_chunk, "chunk", "prints").toDF(
            *join_keys, "right"
        )
        chunk_pairs = left.join(right, join_keys).select("left", "right")
        return chunk_pairs.mapInArrow(
            partial(_verify_candidates, max_distance=self.max_distance),
            "a long, b long",
        )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build signed bit masks such that any two close fingerprints match under at least one.

    Larger inputs use more blocks, which gives longer keys and fewer chance collisions.
    """
    for blocks_per_key in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = max_distance + blocks_per_key
        if num_fingerprints <= _EXPECTED_BUCKET_SIZE << (
            _BITS * blocks_per_key // num_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(start, _BITS, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances between joined chunks, and emit a spanning forest of the matches."""
    for batch in batches:
        forests = [np.empty((2, 0), np.uint64)]
        for chunks in zip(batch["left"], batch["right"]):
            left, right = (chunk.values.to_numpy().view(np.uint64) for chunk in chunks)
            distance = np.bitwise_count(left[:, None] ^ right)
            rows, columns = np.nonzero((distance > 0) & (distance <= max_distance))
            if rows.size:
                nodes, codes = np.unique(
                    np.concatenate([left, right]), return_inverse=True
                )
                pairs = codes[np.stack([rows, columns + len(left)])]
                forests.append(
                    spanning_forest_edges(
                        nodes, merge_roots(np.arange(len(nodes)), pairs)
                    )
                )
        a, b = np.concatenate(forests, axis=1).view(np.int64)
        yield pa.record_batch({"a": a, "b": b})
