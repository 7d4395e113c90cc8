"""Test license detection against handwritten cases and a brute-force scan. Notices are synthetic."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    collect_sorted,
    documents,
    lower_ascii,
)
from tests.support import get_physical_plan
from wiredesk.llm import plans
from wiredesk.llm.license_rules import RULES
from wiredesk.llm.licenses import scan_licenses

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "This is not licensed under the MIT license.": ["denied"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Dual: GPLv3 or the Apache License, Version 2.0": ["apache-2", "gpl-3"],
    "Tous droits réservés.": ["proprietary"],
    "Er kam mit dem Zug; the licensee's summit license lapsed.": [],
}


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def detect_licenses_brute_force(text):
    """Run every rule without its keyword prefilter and check all detection pairs for suppression."""
    delimited_text = "".join(f"<>{word}" for word in license_words(text)) + "<"
    detections = [
        (
            delimited_text.count(">", 0, match.start()),
            delimited_text.count(">", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f" (?:{rule.pattern})(?=<)".replace(" ", "(?:<>)"), delimited_text
        )
    ]

    def suppresses(a, b):
        if RULES[a[2]].priority != RULES[b[2]].priority:
            return (
                RULES[a[2]].priority > RULES[b[2]].priority
                and a[0] < b[1]
                and b[0] < a[1]
            )
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return [
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in sorted(detections)
    ]


def test_keeps_most_specific_overlapping_detection(spark):
    actual = collect_sorted(scan_licenses(documents(spark, NOTICES)))
    assert [row.licenses for row in actual] == list(NOTICES.values())
    assert all((0 < row.score <= 1) == bool(row.licenses) for row in actual)


def test_keyword_prefilter_and_bounded_suppression_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *NOTICES,
        "cc by",
        "nc",
        "under the",
        "mit",
        "license",
        "gnu",
        "gpl v2",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=15)) for _ in range(40)),
    ]
    for text, row in zip(
        texts, collect_sorted(scan_licenses(documents(spark, texts))), strict=True
    ):
        assert row.n_words == len(license_words(text))
        assert [
            (d.start, d.end, d.rule, d.suppressed) for d in row.detections
        ] == detect_licenses_brute_force(text)


@settings(
    max_examples=600,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(st.sampled_from(RULES), st.data())
def test_every_match_contains_a_rule_keyword(rule, data):
    match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert set(match.split(" ")) & set(rule.keywords)


def test_report_counts_all_tracked_phrases_in_long_text(spark, tmp_path):
    texts = [
        "x " * 50_000 + "CC BY-NC " * 3000,
        "cc by nc sa; APACHE license (version 2)",
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert list(
        map(tuple, collect_sorted(plans.license_report(spark, str(tmp_path))))
    ) == [
        (0, 59_000, 3000, 50_000, 58_997, "cc-by-nc", "cc-by-nc", 0.8),
        (1, 8, 2, 0, 4, "apache-2,cc-by-nc", "apache-2,cc-by-nc,cc-by-nc-sa", 0.8),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_handles_duplicate_rows_column_name_conflicts_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "CC0", "x")] * 2, "doc_id long, text string, Score string"
    )
    scanned_df = scan_licenses(docs)
    assert [(row.licenses, row.score) for row in scanned_df.collect()] == [
        (["cc0"], 0.8)
    ] * 2
    assert not re.search(
        f"Exchange|{PYTHON_OPERATOR_PATTERN}", get_physical_plan(scanned_df)
    )
    assert scan_licenses(docs.limit(0)).collect() == []
