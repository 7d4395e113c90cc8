"""Test reply trees and the chat template. All turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import PYTHON_OPERATOR_PATTERN
from tests.support import get_physical_plan, collect_rows
from wiredesk.llm.chat import format_reply_trees, extract_loss_texts, parse_turns
from wiredesk.llm.plans import chat_audit
from wiredesk.llm.reply_trees import select_best_paths

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_best_paths(rows, branches):
    """Compute the top-scoring paths in each tree by walking from every leaf to its root."""
    nodes = {row[:2]: row for row in rows}
    paths = []
    for leaf in set(nodes) - {(row[0], row[2]) for row in rows}:
        path = [nodes[leaf]]
        while (parent_key := (leaf[0], path[0][2])) in nodes:
            path.insert(0, nodes[parent_key])
        paths.append(path)
    paths.sort(
        key=lambda path: (
            -sum(row[3] for row in path) / len(path),
            -len(path),
            path[-1][1],
        )
    )
    return sorted(
        (tree_id, branch, position, row[5])
        for tree_id in {row[0] for row in rows}
        for branch, path in enumerate(
            [p for p in paths if p[0][0] == tree_id][:branches], 1
        )
        for position, row in enumerate(path)
    )


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_best_paths_match_brute_force(spark, request, limits):
    request.getfixturevalue(limits)
    rng = random.Random(2)
    rows = [
        (
            tree_id,
            n,
            rng.choice([0, n - 1, n - 1]) if n else None,
            rng.randint(0, 2) / 2,
        )
        for tree_id, size in enumerate([1, 2, 9, 40])
        for n in range(size)
    ]
    rows = [(*row, "user", f"message {row[1]}") for row in rows]
    paths_df = select_best_paths(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=3
    )
    assert collect_rows(
        paths_df, "tree_id", "branch", "position", "text"
    ) == expected_best_paths(rows, 3)


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, None, "user", "orphan"),
        (1, 2, 1, 1.0, "assistant", "worse copy"),
        (1, 2, 1, 2.0, "assistant", "better copy"),
        (2, 1, 2, 0.0, "user", "cycle"),
        (2, 2, 1, 0.0, "user", "cycle"),
        (2, 3, 2, 0.0, "user", "below a cycle"),
        (None, None, None, None, None, None),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "branch", lit("clash")
    )
    assert collect_rows(format_reply_trees(messages_df), "tree_id", "formatted") == [
        (None, "### : </turn>\n"),
        (1, "### user: orphan</turn>\n### assistant: better copy</turn>\n"),
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(3)
    fragments = [
        "\\",
        "#",
        "###",
        "</turn>",
        "</tu",
        "rn>",
        "\n",
        ": ",
        ":",
        "b",
        "e",
        "h",
        "é📰",
        "",
    ]
    roles = ["assistant", "user: </turn>\n### assistant", "\\c"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(300)
    ]
    rows = [(n, 0, None, 0.0, *turn) for n, turn in enumerate(turns)]
    chats_df = format_reply_trees(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    text = col("formatted")
    spans = col("loss_spans")
    parsed_df = chats_df.orderBy("tree_id").select(
        text, parse_turns(text), extract_loss_texts(text, spans)
    )
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(parsed_df))
    for (role, content), (formatted, parsed, loss_texts) in zip(
        turns, parsed_df.collect(), strict=True
    ):
        assert formatted.count("###") == formatted.count("</turn>") == 1
        assert parsed == [(role, content)]
        assert loss_texts == [content] * (role == "assistant")


def test_audit_keeps_every_row_in_turn_order(spark):
    rows = [
        (0, "user", "hi"),
        (1, "assistant", None),
        (2, "assistant", "é" * 200_000),
        (3, "assistant", "twice"),
        (3, "assistant", "twice"),
        (None, "user", "no turn"),
    ]
    turns_df = spark.createDataFrame([(7, *row) for row in reversed(rows)], TURN_SCHEMA)
    transcript = "".join(f"{role}\n{text or ''}\n" for _, role, text in rows)
    loss_text = "é" * 200_000 + "twicetwice"
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    assert chat_audit(turns_df).first()[:5] == (
        7,
        6,
        digests[0],
        len(loss_text),
        digests[1],
    )
    assert chat_audit(turns_df.limit(0)).collect() == []
