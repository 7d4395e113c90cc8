"""Convert raw documents to token ids: filter, deduplicate, mask, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, and empty input gives empty output. Each result is written
as Parquet under ``spark.checkpoint.dir``, so executor loss recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wiredesk.llm.mixing import Mixer
from wiredesk.llm.pii import PiiTagger
from wiredesk.llm.plans import cycled_weights, default_tokenizer, read_corpus
from wiredesk.llm.quality import QualityRules
from wiredesk.llm.simhash import SimHash
from wiredesk.sources.files import materialise


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Null and empty texts are dropped."""
    return QualityRules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id (even if it is repeated)."""
    return SimHash().deduplicate(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    masked_df = PiiTagger.for_corpus(docs).redact(docs)
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, with up to three rows per document and none if it has no words."""
    return Mixer().mix(docs, cycled_weights(docs)).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, a token count and a decode round-trip flag. Null text has no tokens."""
    encoded_df = default_tokenizer(spark).encode(docs, decode=True)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return encoded_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "round_trips": col("decoded") == text_bytes,
        }
    ).drop("decoded")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
