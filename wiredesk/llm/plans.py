"""Predefined pipelines that run corpus operators on a data directory and return audit columns."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from wiredesk.llm.bpe import Tokenizer
from wiredesk.llm.chat import format_reply_trees, extract_loss_texts, parse_turns
from wiredesk.llm.embedding_dedup import EmbeddingDedup
from wiredesk.llm.html_extraction import StyleTrees
from wiredesk.llm.license_rules import RULES
from wiredesk.llm.licenses import scan_licenses
from wiredesk.llm.lm_scoring import LanguageModel
from wiredesk.llm.mixing import Mixer
from wiredesk.llm.pii import PiiTagger
from wiredesk.llm.quality import QualityRules
from wiredesk.llm.reply_trees import convert_turns_to_messages
from wiredesk.llm.simhash import SimHash
from wiredesk.operators.ranking import with_global_row_number
from wiredesk.sources.inputs import spread, table_path

# Rules whose matches are counted separately, even if another detection suppresses them.
_TRACKED_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
_WEIGHT_CYCLE = (5.0, 2.0, 1.0)
_FOLDS, _HELD_OUT_FOLD = 7, 2


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table (all by default), partitioned across the cores."""
    path = table_path(data_dir, table_name)
    return spread(spark.read.parquet(path).select(*columns or "*"), path)


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 50,000-token byte-level tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.load(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of the three tracked phrases."""
    scanned_df = scan_licenses(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )
    tracked_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(RULES)
        if rule.pattern in _TRACKED_PHRASES
    ]
    matches = F.filter(
        "detections", lambda detection: detection.rule.isin(tracked_rule_ids)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(matches).cast("long").alias("n_base"),
        array_min(matches.start).alias("first_word"),
        array_max(matches.start).alias("last_word"),
        array_join(sort_array(array_distinct(matches.label)), ",").alias("base_labels"),
        array_join(sort_array(array_union(matches.label, "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output."""
    chats_df = format_reply_trees(convert_turns_to_messages(turns)).withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "trained": array_join(
                extract_loss_texts(col("formatted"), col("loss_spans")), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return chats_df.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = StyleTrees().extract(
        read_corpus(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = SimHash().groups(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    fold = crc32(col("doc_id").cast("string")) % _FOLDS
    is_held_out = fold.eqNullSafe(_HELD_OUT_FOLD)
    model = LanguageModel.fit(docs.where(~is_held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    scored_df = model.score(docs)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, language baseline distances and ``kept`` flag."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    return QualityRules().judge(docs).drop("text", "lang")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return (
        default_tokenizer(spark)
        .encode(docs, decode=True)
        .select("doc_id", *token_digests())
    )


def token_digests() -> list[Column]:
    """Build audit columns from ``token_ids`` and ``decoded``."""
    serialised_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialised_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document when mixing sources by ``cycled_weights``."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "source", "text")
    return (
        Mixer()
        .plan(docs, cycled_weights(docs))
        .report()
        .withColumnRenamed("id", "doc_id")
    )


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 5, 2 and 1 round-robin to the sources in code point order, nulls last."""
    ranked_df = with_global_row_number(
        docs.select("source").distinct(), [isnull("source"), col("source")]
    )
    weight = lit(list(_WEIGHT_CYCLE))[
        ((col("position") - 1) % len(_WEIGHT_CYCLE)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, group and whether it is the representative."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding")
    return EmbeddingDedup().groups(embeddings_df)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def serialise_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    tagged_df = PiiTagger.for_corpus(docs).find(docs)
    return tagged_df.select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialise_spans(pattern_spans), 256).alias("base_sha256"),
        serialise_spans(col("pii")).alias("spans"),
    )
