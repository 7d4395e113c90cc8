"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task.

No shuffle is needed. Each task pre-tokenizes its texts into words and encodes each distinct word
once: its bytes become token-position rows, which a recursive query merges until no ranked pair
remains. Token ids match tiktoken's for the same rank file, without special tokens. Pre-tokenization
can differ only for Unicode letters and digits too new for one of the two regex engines.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import count, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from wiredesk.llm.arrays import concat_ranges, slice_by_size, slice_by_text_bytes
from wiredesk.llm.columns import with_struct_fields, text_or_empty

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_TOKENS = 1 << 20
_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 1 << 18
_REMEMBERED_WORDS = 500_000
_REMEMBERED_IDS = 8_000_000
_LONG_WORD_BYTES = 64

# Each row holds a token spanning bytes [pos, stop) and the next token (follower). Merging a pair
# drops its left row, replaces its right row with the merged token, and updates the preceding
# row's follower. A merged token's id is its rank.
_MERGE_LEFTMOST = """
WITH RECURSIVE state AS (
    SELECT word, pos, stop, token, follower, false AS done FROM symbols
    UNION ALL (
        WITH open AS (SELECT * FROM state WHERE NOT done),
        lowest AS (
            SELECT word, min((merged::BIGINT << 32) + pos) AS pick
            FROM open JOIN merges USING (token, follower) GROUP BY word
        ),
        picks AS (
            SELECT word, (pick >> 32)::INT AS merged, (pick & 4294967295)::INT AS start FROM lowest
        )
        SELECT word,
               if(stop = start + width, start, pos),
               stop,
               if(stop = start + width, merged, token),
               if(stop = start, merged, follower),
               merged IS NULL
        FROM open
        LEFT JOIN (SELECT picks.*, width FROM picks JOIN tokens ON id = merged) USING (word)
        WHERE pos IS DISTINCT FROM start
    )
)
SELECT pos, token FROM state WHERE done
"""

# Variant for long words, where one merge per iteration would take quadratic time. A "settled"
# merged token forms no lower-ranked pair, so the next iterations could only merge the same pair's
# other occurrences from left to right. Those merges are applied in a single iteration.
_MERGE_REPEATS = """
WITH RECURSIVE state AS (
    SELECT word, pos, stop, token, follower, false AS done FROM symbols
    UNION ALL (
        WITH open AS (SELECT * FROM state WHERE NOT done),
        ranked AS (SELECT * FROM open JOIN merges USING (token, follower)),
        lowest AS (SELECT word, min(merged) AS merged FROM ranked GROUP BY word),
        tied AS (
            SELECT word, pos, merged, settled, row_number() OVER by_pos AS place,
                   pos IS DISTINCT FROM lag(stop) OVER by_pos AS starts_run
            FROM ranked JOIN lowest USING (word, merged)
            WINDOW by_pos AS (PARTITION BY word ORDER BY pos)
        ),
        picks AS (
            SELECT pos AS start, pos + width AS finish, merged
            FROM tied JOIN tokens ON id = merged
            WINDOW by_pos AS (PARTITION BY word ORDER BY pos)
            QUALIFY (place - max(if(starts_run, place, 0)) OVER by_pos) % 2 = 0
                AND (settled OR place = 1)
        )
        SELECT word, coalesce(own.start, pos), stop, coalesce(own.merged, token),
               coalesce(next.merged, follower), lowest.merged IS NULL
        FROM open
        LEFT JOIN lowest USING (word)
        LEFT JOIN picks own ON stop = own.finish
        LEFT JOIN picks next ON stop = next.start AND follower >= 0
        ANTI JOIN picks gone ON pos = gone.start
    )
)
SELECT pos, token FROM state WHERE done
"""

_DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes, count(*) AS known
FROM positions JOIN tokens USING (id) GROUP BY text
"""


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by ``ranks`` (token bytes to rank) and a word-splitting ``pattern``.

    All methods preserve every row and column, including duplicate rows. Output columns overwrite
    any with the same name. Empty input gives empty output. Texts and words have no length limit.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len(self.ranks) > _MAX_TOKENS:
            raise ValueError(
                f"A vocabulary goes to every task and may have {_MAX_TOKENS} tokens."
            )
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        vocab_df = spark.read.csv(
            path, "token string, rank int", sep=" ", mode="FAILFAST"
        )
        rows = vocab_df.take(_MAX_TOKENS + 1)
        return cls({base64.b64decode(token): rank for token, rank in rows}, pattern)

    def encode(
        self, docs: DataFrame, text_col: str = "text", decode: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` and, if ``decode`` is set, the round-tripped ``decoded`` bytes.

        Null text is treated as empty and produces no token ids.
        """
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            (self.ranks, _build_merge_table(self.ranks))
        )
        pattern = self.pattern

        @arrow_udf("token_ids array<int>" + (", decoded binary" if decode else ""))
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_Codec(*broadcast_vocab.value, pattern)) as codec:
                for texts in batches:
                    for chunk in slice_by_text_bytes(texts, _SLICE_BYTES):
                        fields = {"token_ids": codec.encode(texts[chunk])}
                        if decode:
                            fields["decoded"] = codec.decode(fields["token_ids"])
                        yield pa.record_batch(fields).to_struct_array()

        return with_struct_fields(docs, bpe_encode(text_or_empty(text_col)))

    def decode(self, docs: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add the ``decoded`` bytes: empty for a null array, null if any id is null or unknown."""
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
            (self.ranks, _build_merge_table(self.ranks))
        )
        pattern = self.pattern

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_Codec(*broadcast_vocab.value, pattern)) as codec:
                yield from map(codec.decode, batches)

        ids = coalesce(col(ids_col), array()).try_cast("array<int>")
        return docs.withColumn("decoded", bpe_decode(ids))


def _build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    merges = [
        (ranks[token_bytes[:split]], ranks[token_bytes[split:]], rank)
        for token_bytes, rank in ranks.items()
        for split in range(1, len(token_bytes))
        if token_bytes[:split] in ranks and token_bytes[split:] in ranks
    ]
    token, next_token, merged = np.array(merges, np.int32).reshape(-1, 3).T
    tokens_with_lower_merge = np.concatenate(
        [token[token > merged], next_token[next_token > merged]]
    )
    can_batch_merge = ~np.isin(merged, tokens_with_lower_merge)
    return pa.table(
        {
            "token": token,
            "follower": next_token,
            "merged": merged,
            "settled": can_batch_merge,
        }
    )


class _Codec:
    """Per-task BPE codec with an in-memory DuckDB database and a bounded cache of encoded words."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table, pattern: str) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens = pa.table(
            {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
        data, ends = _concat_word_bytes(list(ranks))
        bigram_starts = np.setdiff1d(np.arange(len(data)), ends - 1, assume_unique=True)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[data[bigram_starts], data[bigram_starts + 1]] = True
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(merges).create("merges")
        columns = "id, hex(bytes) AS hex, octet_length(bytes)::INT AS width"
        self._db.from_arrow(tokens).project(columns).create("tokens")
        # Cardinality estimates are poor in recursive CTEs, so each join lists its small side last.
        self._db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        self._forget()

    def close(self) -> None:
        self._db.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._numbers) > _REMEMBERED_WORDS or len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        num_cached = len(self._numbers)
        get_word_index = self._numbers.__getitem__
        indices_per_text = [
            np.fromiter(map(get_word_index, self._split(t)), np.int32)
            for t in texts.to_pylist()
        ]
        new_words = islice(reversed(self._numbers), len(self._numbers) - num_cached)
        self._remember([word.encode() for word in new_words][::-1])
        word_indices = np.concatenate(indices_per_text)
        starts = self._offsets[word_indices]
        lengths = self._offsets[word_indices + 1] - starts
        text_ends = np.cumsum([0, *map(len, indices_per_text)])
        offsets = np.concatenate([[0], np.cumsum(lengths)])[text_ends].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self._ids[concat_ranges(starts, lengths)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().to_numpy()
        decoded = [None if length else b"" for length in lengths]
        for chunk in slice_by_size(lengths, _SLICE_ROWS):
            flat_ids = ids[chunk].flatten()
            text_indices = pc.add(pc.list_parent_indices(ids[chunk]), chunk.start).cast(
                pa.int32()
            )
            positions = {
                "text": text_indices,
                "pos": np.arange(len(flat_ids), dtype=np.int32),
                "id": flat_ids,
            }
            self._db.register("positions", pa.table(positions))
            for row, data, num_matched in self._db.execute(_DECODE).fetchall():
                decoded[row] = data if num_matched == lengths[row] else None
        return pa.array(decoded, pa.binary())

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _remember(self, words: list[bytes]) -> None:
        """Encode new words and append their token ids to the cache."""
        if not words:
            return
        data, ends = _concat_word_bytes(words)
        lengths = np.diff(ends, prepend=0)
        # A word in the vocabulary is encoded as a single token, even if no merges produce it.
        word_token_ids = np.array(
            [self._ranks.get(word, -1) for word in words], np.int32
        )
        token_by_pos = np.full(len(data), -1, np.int32)
        token_by_pos[ends - lengths] = word_token_ids
        # Bytes that aren't adjacent in any token never merge, so split words into segments there.
        is_segment_end = np.append(~self._joinable[data[:-1], data[1:]], True)
        is_segment_end[ends - 1] = True
        segment_ids = np.cumsum(is_segment_end, dtype=np.int32) - is_segment_end
        token = self._byte_ids[data]
        pos = np.arange(len(data), dtype=np.int32)
        next_token = np.where(is_segment_end, -1, np.roll(token, -1))
        symbols = pa.table(
            {
                "word": segment_ids,
                "pos": pos,
                "stop": pos + 1,
                "token": token,
                "follower": next_token,
            }
        )
        needs_merge = np.repeat(word_token_ids < 0, lengths)
        is_long = np.bincount(segment_ids)[segment_ids] > _LONG_WORD_BYTES
        for query, mask in ((_MERGE_LEFTMOST, ~is_long), (_MERGE_REPEATS, is_long)):
            if (needs_merge & mask).any():
                self._db.register("symbols", symbols.filter(needs_merge & mask))
                merged = self._db.execute(query).fetchnumpy()
                token_by_pos[merged["pos"]] = merged["token"]
        is_token_start = token_by_pos >= 0
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(is_token_start)[ends - 1]
        )
        self._ids = np.append(self._ids, token_by_pos[is_token_start])


def _concat_word_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and each word's end offset."""
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(
        [len(word) for word in words]
    )
