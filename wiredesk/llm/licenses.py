"""Rule-based licence detection, implemented as a single Spark SQL expression with no shuffle."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from wiredesk.llm.columns import (
    with_struct_fields,
    let,
    lower_ascii,
    make_struct,
    text_or_empty,
    split_words,
)
from wiredesk.llm.license_rules import RULES, Rule

# Matches digits, a-z and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Detect licences and add ``n_words``, ``detections``, ``licenses`` and ``score`` columns.

    Only rules with a keyword in the text are evaluated. Each detection records its rule index and
    a zero-based word span from ``start`` (inclusive) to ``end`` (exclusive). It is ``suppressed``
    if it overlaps a higher-priority detection, or is contained in an equal-priority one that is
    longer or comes from an earlier rule. ``licenses`` holds the distinct labels of unsuppressed
    detections, and ``score`` is their maximum confidence.

    Null text is treated as empty: no words, no detections and a score of 0. All rows are preserved,
    including duplicates, and empty input produces empty output. Existing columns with the same
    names are overwritten.
    """

    def build_summary(words: Column, detections: Column) -> Column:
        unsuppressed = F.filter(detections, lambda detection: ~detection.suppressed)
        return make_struct(
            n_words=size(words).cast("long"),
            detections=detections,
            licenses=sort_array(array_distinct(unsuppressed.label)),
            score=coalesce(array_max(unsuppressed.confidence), lit(0.0)),
        )

    def scan(words: Column) -> Column:
        ordered = sort_array(_match_rules(words, rules))
        return let(
            let(ordered, _mark_suppressed),
            lambda resolved: build_summary(words, resolved),
        )

    return with_struct_fields(
        docs,
        let(split_words(lower_ascii(text_or_empty(text_col)), _WORD_PATTERN), scan),
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal as a single plan node. Catalyst constant-folds the JSON parsing."""
    return from_json(lit(json.dumps(value)), schema)


def _candidate_rule_indices(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the indices of rules with at least one keyword in ``words``."""
    indices_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for keyword in rule.keywords:
            indices_by_keyword[keyword].append(rule_index)
    keyword_map = _nested_literal(indices_by_keyword, "map<string, array<int>>")
    matched_keywords = array_intersect(words, map_keys(keyword_map))
    return array_distinct(
        flatten(transform(matched_keywords, lambda keyword: keyword_map[keyword]))
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches for the rules that pass the keyword prefilter.

    Spark does not return match offsets, so each word is prefixed with its index:
    ``<0>cc<1>by<2>nc<``.
    """
    indexed_words = transform(
        words, lambda word, i: concat(lit("<"), i, lit(">"), word)
    )
    rule_table = _nested_literal(
        [
            rule._replace(pattern=_to_indexed_pattern(rule.pattern))._asdict()
            for rule in rules
        ],
        "array<struct<label string, pattern string, priority int, confidence double>>",
    )

    def match_rule(text: Column, rule_index: Column) -> Column:
        rule = rule_table[rule_index]
        return transform(
            regexp_extract_all(text, rule.pattern, 0),
            lambda match: make_struct(
                start=regexp_extract(match, r"^<(\d+)>", 1).cast("long"),
                end=regexp_extract(match, r"<(\d+)>[^<]*$", 1).cast("long") + 1,
                rule=rule_index,
                label=rule.label,
                priority=rule.priority,
                confidence=rule.confidence,
            ),
        )

    def match_candidates(candidates: Column) -> Column:
        text = when(
            size(candidates) > 0, concat(array_join(indexed_words, ""), lit("<"))
        )
        return let(
            text,
            lambda text: flatten(transform(candidates, lambda i: match_rule(text, i))),
        )

    return let(_candidate_rule_indices(words, rules), match_candidates)


def _to_indexed_pattern(pattern: str) -> str:
    return f" (?:{pattern})(?=<)".replace(" ", r"(?:<\d++>)")


def _mark_suppressed(ordered: Column) -> Column:
    """Add a ``suppressed`` flag to each detection in ``ordered``, which must be sorted by start.

    Matches of the same rule start at different words, so overlapping detections are at most
    (number of matched rules) x (longest match length) positions apart. Searching only that window
    keeps the runtime linear in the number of detections.
    """
    max_length = array_max(
        transform(ordered, lambda detection: detection.end - detection.start)
    )
    radius = (size(array_distinct(ordered.rule)) * max_length).cast("int")

    def add_flag(detection: Column, i: Column, radius: Column) -> Column:
        window = sequence(
            greatest(i - radius, lit(0)), least(i + radius, size(ordered) - 1)
        )
        return detection.withField(
            "suppressed", exists(window, lambda j: _suppresses(ordered[j], detection))
        )

    return let(
        radius,
        lambda radius: transform(
            ordered, lambda detection, i: add_flag(detection, i, radius)
        ),
    )


def _suppresses(detection: Column, other: Column) -> Column:
    overlaps = (detection.start < other.end) & (other.start < detection.end)
    contains = (detection.start <= other.start) & (other.end <= detection.end)
    wins_tiebreak = (detection.end - detection.start > other.end - other.start) | (
        detection.rule < other.rule
    )
    same_priority = detection.priority == other.priority
    return overlaps & (
        (detection.priority > other.priority)
        | (same_priority & contains & wins_tiebreak)
    )
