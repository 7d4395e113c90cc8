"""Document quality filters based on repetition and distance from per-language baseline histograms.

All logic uses Spark SQL expressions. Texts are never shuffled; only the counts for word hash
buckets and for the few common-word candidates are.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    median,
    nth_value,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wiredesk.llm.columns import (
    WORD,
    with_struct_fields,
    let,
    make_struct,
    text_or_empty,
    split_words,
)
from wiredesk.operators.skew import lookup_join
from wiredesk.sources.files import materialise

_SYMBOLS = "[#*$%&|<>]"
# Caseless letters count as lowercase. Two extra classes cover spaces and all other characters.
# Java regex uses a lookup table for listed characters, much faster than ranges and categories.
_ASCII_LOWER_OR_BLANK = f"[{string.ascii_lowercase} ]+"
_OTHER_LOWER = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_RARER_CLASSES = (
    r"[\p{Lu}\p{Lt}]+",
    r"\p{N}+",
    r"[\t-\r]+",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，]+""",
    r"[!?¡¿]+",
)
_CLASS_COUNT = len(_RARER_CLASSES) + 3
# Proportions are quantised to this many steps to bound the aggregation state of an exact median.
_SHARE_STEPS = 2000
# Enough bits for any array index.
_PLACE_BITS = 31
# These control how many words are pruned before counting and never affect the result.
# Buckets far outnumber a document's words, so rare words alone can't push one over the threshold.
_WORD_BUCKETS = 8192
_SHORT_WORD_CHARS = 3
# Together these cap the broadcast of candidate buckets at about 2 MB.
_MAX_CANDIDATE_BUCKETS = 512
_MAX_SCREENED_LANGUAGES = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams of length ``window_words``. Otherwise it
    is rejected if its distribution of character classes or of the language's top ``common_words``
    is too far from the baseline, by Jensen-Shannon distance (0 to 1) with a tolerance for sampling
    noise. These checks only apply if the document meets ``min_chars_tested`` or
    ``min_words_tested`` respectively, and its language has at least ``min_reference_docs``.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    common_words: int = 24
    max_char_distance: float = 0.16
    max_word_distance: float = 0.28
    min_chars_tested: int = 60
    min_words_tested: int = 50
    min_reference_docs: int = 10

    def references(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Compute one row of baseline histograms per language from all documents.

        Character proportions are medians across documents and common words are ranked by document
        frequency, so neither junk nor a large group of duplicates dominates the baseline. Documents
        with a null language could be in any language, so they only get a character baseline.
        """
        texts_df = docs.select(_language_key(lang_col), text_or_empty(text_col)).toDF(
            "language", "text"
        )
        chars_df = _build_char_baselines(texts_df).where(
            col("documents") >= self.min_reference_docs
        )
        words_df = _build_word_baselines(
            texts_df.where("language != ''"), self.common_words
        )
        return materialise(
            chars_df.join(words_df, "language", "left"), "language-references"
        )

    def judge(
        self,
        docs: DataFrame,
        references: DataFrame | None = None,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> DataFrame:
        """Add quality metrics, both distances and the ``base_failed`` and ``kept`` flags.

        ``references`` defaults to baselines computed from ``docs``. Null text is treated as empty
        and fails. A skipped check gives a null distance, which never rejects a row. Duplicate rows
        get the same result, and empty input gives empty output. Added columns overwrite existing
        columns of the same name.
        """
        if references is None:
            references = self.references(docs, text_col, lang_col)
        packed_df = docs.select(
            _language_key(lang_col), text_or_empty(text_col), struct("*")
        )
        joined_df = lookup_join(
            packed_df.toDF("language", "text", "row"), references, "language", "left"
        )
        derived_cols = {
            "words": split_words(col("text")),
            "unusual": _strip_common_chars(col("text")),
        }
        ngrams_df = _with_candidate_ngrams(
            joined_df.withColumns(derived_cols), self.window_words
        )
        return with_struct_fields(
            with_struct_fields(ngrams_df, self._measurements()),
            self._verdict(),
            unpack="row",
        )

    def keep(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Return the rows that pass ``judge``, with their original columns unchanged."""
        packed_df = docs.select(text_col, lang_col, struct("*")).toDF(
            "text", "lang", "original"
        )
        return self.judge(packed_df).where("kept").select("original.*")

    def _measurements(self) -> Column:
        text = col("text")
        words = col("words")
        unusual = col("unusual")
        char_counts = _count_char_classes(text, unusual)
        char_distance = let(
            char_counts, lambda counts: jensen_shannon_distance(counts, col("classes"))
        )
        word_counts = _count_common_words(words, col("common"))
        word_distance = let(
            word_counts, lambda counts: jensen_shannon_distance(counts, col("usage"))
        )
        metrics = make_struct(
            n_words=F.size(words).cast("long"),
            word_chars=F.length(array_join(words, "")).cast("long"),
            n_symbols=regexp_count(unusual, lit(_SYMBOLS)).cast("long"),
            n_dup_lines=_count_duplicate_lines(text).cast("long"),
            n_repeat_words=_count_repeated_words(
                col("ordered"), self.window_words
            ).cast("long"),
            char_distance=when(F.length(text) >= self.min_chars_tested, char_distance),
            word_distance=when(F.size(words) >= self.min_words_tested, word_distance),
        )
        return make_struct(measured=metrics)

    def _verdict(self) -> Column:
        metrics = col("measured")
        base_failed = (metrics.n_words < self.min_words) | (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        # Characters in a word aren't independent, so both checks use the word count as sample size.
        char_limit = _add_sampling_tolerance(
            self.max_char_distance, _CLASS_COUNT, metrics.n_words
        )
        word_limit = _add_sampling_tolerance(
            self.max_word_distance, self.common_words + 1, metrics.n_words
        )
        is_outlier = (metrics.char_distance > char_limit) | (
            metrics.word_distance > word_limit
        )
        passed = ~base_failed & ~coalesce(is_outlier, lit(False))
        return metrics.withField("base_failed", base_failed).withField("kept", passed)


def jensen_shannon_distance(counts: Column, baseline: Column) -> Column:
    """Return two histograms' base-2 Jensen-Shannon distance; null if either is null or all zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalise_counts(counts),
        _normalise_counts(baseline),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _add_sampling_tolerance(
    distance: float, n_bins: int, sample_size: Column
) -> Column:
    """Relax a distance threshold by twice the divergence expected from sampling noise."""
    expected_divergence = try_divide(lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return sqrt(distance**2 + 2 * expected_divergence)


def _language_key(lang_col: str) -> Column:
    return coalesce(col(lang_col).cast("string"), lit(""))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalise_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _build_char_baselines(texts_df: DataFrame) -> DataFrame:
    counts = let(
        col("text"), lambda text: _count_char_classes(text, _strip_common_chars(text))
    )
    medians = [
        median(F.round(col("shares")[i] * _SHARE_STEPS)) for i in range(_CLASS_COUNT)
    ]
    return (
        with_struct_fields(texts_df, make_struct(shares=let(counts, _normalise_counts)))
        .groupBy("language")
        .agg(
            count(col("shares")[0]).alias("documents"), array(*medians).alias("classes")
        )
    )


def _word_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_WORD_BUCKETS))


def _find_candidate_buckets(texts_df: DataFrame, size: int) -> DataFrame:
    """Find hash ``buckets`` guaranteed to contain each language's top ``size`` words.

    Words are ranked by document frequency. Short words are few and often common, so they are
    counted exactly, and ``size`` of them give a lower bound for every common word. Longer words are
    aggregated per bucket: if their total is below the bound, so is each word's count. A language is
    omitted if too few buckets are pruned.
    """
    word = col("word")
    short_word = when(F.length(word) <= _SHORT_WORD_CHARS, word).otherwise("")
    bounds_df = (
        texts_df.select(
            "language", explode(array_distinct(split_words(col("text")))).alias("word")
        )
        .groupBy(
            "language", _word_bucket(word).alias("bucket"), short_word.alias("short")
        )
        .agg(count("*").alias("spread"))
        .withColumn("exact", when(col("short") != "", col("spread")))
        .groupBy("language", "bucket")
        .agg(F.max("exact").alias("at_least"), F.max("spread").alias("at_most"))
    )
    rank_window = Window.partitionBy("language").orderBy(desc("at_least"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bounds_df.withColumn(
            "bar", nth_value("at_least", max(size, 1)).over(unbounded_window)
        )
        .where("at_most >= bar")
        .groupBy("language", "bar")
        .agg(collect_list("bucket").alias("buckets"))
        .where(F.size("buckets") <= _MAX_CANDIDATE_BUCKETS)
        .orderBy(desc("bar"), "language")
        .limit(_MAX_SCREENED_LANGUAGES)
        .drop("bar")
    )


def _build_word_baselines(texts_df: DataFrame, size: int) -> DataFrame:
    """Return each language's ``common`` words and ``usage`` counts, with a bin for all others."""
    # Each document emits an empty-string sentinel (representing all its words, always ranked
    # first), then its distinct words, then every occurrence. If buckets is null, nothing is pruned.
    exploded_words = posexplode_outer("all").alias("place", "word")
    is_candidate = isnull("buckets") | array_contains(
        "buckets", _word_bucket(col("word"))
    )
    candidates_df = (
        texts_df.join(
            broadcast(_find_candidate_buckets(texts_df, size)), "language", "left"
        )
        .withColumn("words", split_words(col("text")))
        .withColumn("once", array_distinct("words"))
        .withColumns({"length": F.size("words"), "different": F.size("once")})
        .withColumn("all", concat(array(lit("")), "once", "words"))
        .select("language", "buckets", "length", "different", exploded_words)
        .where((col("place") == 0) | is_candidate)
    )
    is_occurrence = col("place") > col("different")
    occurrences = when(col("place") == 0, col("length")).otherwise(
        is_occurrence.cast("int")
    )
    counts_df = candidates_df.groupBy("language", "word").agg(
        count_if(~is_occurrence).alias("spread"), F.sum(occurrences).alias("uses")
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("spread"), "word")
    )
    top_words_df = (
        counts_df.withColumn("rank", rank)
        .where(col("rank") <= size + 1)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("rank", "word", "uses"))).alias("top"))
        .where("size(top) > 1")
    )
    total = col("top")[0]
    common_words = F.slice("top", 2, size)
    histogram = concat(
        common_words.uses, array(total.uses - _array_sum(common_words.uses))
    )
    return top_words_df.select(
        "language", common_words.word.alias("common"), histogram.alias("usage")
    )


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(regexp_replace(text, pattern, ""))


def _strip_common_chars(text: Column) -> Column:
    """Remove spaces and the letters a to z, which leaves a short string for most prose."""
    return regexp_replace(text, _ASCII_LOWER_OR_BLANK, "")


def _count_char_classes(text: Column, unusual: Column) -> Column:
    """Count characters per class, stripping the two largest classes first to shorten the scans."""
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))

    def build_histogram(remaining: Column) -> Column:
        common_counts = let(
            n_spaces, lambda n: array(F.length(text) - F.length(remaining) - n, n)
        )
        rare_counts = array(
            *(_count_matching_chars(remaining, pattern) for pattern in _RARER_CLASSES)
        )
        return let(
            rare_counts,
            lambda n: concat(
                common_counts, n, array(F.length(remaining) - _array_sum(n))
            ),
        )

    return let(regexp_replace(unusual, _OTHER_LOWER, ""), build_histogram)


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words.

    Candidate words are individually padded with spaces and concatenated, because Spark searches
    a string much faster than an array of strings.
    """

    def pad(word: Column) -> Column:
        return concat(lit(" "), word, lit(" "))

    def count_occurrences(joined: Column, word: Column) -> Column:
        removed_bytes = octet_length(joined) - octet_length(replace(joined, pad(word)))
        return removed_bytes / octet_length(pad(word))

    def filter_candidates(common_text: Column) -> Column:
        return F.filter(words, lambda word: common_text.contains(word))

    joined = pad(array_join(let(array_join(common_words, ""), filter_candidates), "  "))
    counts = let(
        joined,
        lambda joined: transform(
            common_words, lambda word: count_occurrences(joined, word)
        ),
    )
    return let(
        counts, lambda counts: concat(counts, array(F.size(words) - _array_sum(counts)))
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        lines_with_words, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )


def _with_candidate_ngrams(df: DataFrame, ngram_size: int) -> DataFrame:
    """Add ``ordered``, a sorted array of possibly repeated n-grams as (``window``, ``start``).

    Only n-grams with a duplicate hash are built as strings. They are then compared as text, so a
    hash collision costs time but doesn't affect counts. The column is null if all hashes differ.
    """

    def build_ngram(start: Column) -> Column:
        return make_struct(
            window=array_join(_ngram_at(start, ngram_size), " "), start=start
        )

    sorted_ngrams = sort_array(
        transform(_find_duplicate_positions(col("hashes")), build_ngram)
    )
    has_duplicate_hashes = F.size(array_distinct("hashes")) < F.size("hashes")
    hashed_df = df.withColumn("hashes", _hash_ngrams(col("words"), ngram_size))
    return hashed_df.withColumn("ordered", when(has_duplicate_hashes, sorted_ngrams))


def _ngram_at(start: Column, ngram_size: int) -> Column:
    """Return the n-gram at ``start``. In a lambda, ``slice`` would copy all words on each call."""
    return array(*(col("words")[start + offset] for offset in range(ngram_size)))


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Hash every n-gram by combining hashes of shorter n-grams that double in length."""

    def extend_hashes(hashes: Column, step: int) -> Column:
        shifted = F.slice(hashes, step + 1, F.size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    hashes, length = words, 1
    while length < ngram_size:
        step = min(length, ngram_size - length)
        hashes, length = let(hashes, partial(extend_hashes, step=step)), length + step
    return F.slice(hashes, 1, greatest(F.size(words) - ngram_size + 1, lit(0)))


def _find_duplicate_positions(values: Column) -> Column:
    """Return the 0-based indices of all duplicated values. Hash collisions may add a few more."""

    def pack_hash_and_index(value: Column, index: Column) -> Column:
        return shiftleft(xxhash64(value), _PLACE_BITS) + index

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_hash(entry: Column, i: Column) -> Column:
            differences = [
                entry.bitwiseXOR(get(sorted_entries, i + offset)) for offset in (-1, 1)
            ]
            return (
                least(*(shiftrightunsigned(bits, _PLACE_BITS) for bits in differences))
                == 0
            )

        return F.filter(sorted_entries, has_duplicate_hash)

    duplicates = let(
        sort_array(transform(values, pack_hash_and_index)), filter_to_duplicates
    )
    return transform(
        duplicates, lambda entry: entry.bitwiseAND(2**_PLACE_BITS - 1).cast("int")
    )


def _count_repeated_words(sorted_ngrams: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry.window.isin(
            get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return _array_sum(lengths)

    return coalesce(
        let(
            sort_array(F.filter(sorted_ngrams, is_duplicate).start), count_covered_words
        ),
        lit(0),
    )
