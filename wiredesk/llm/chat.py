"""Chat formatting and loss masks for training data, built with Spark SQL expressions.

Each turn is formatted as ``### role: text</turn>`` followed by a newline. Delimiters inside texts
and roles are escaped reversibly, so a message cannot inject a turn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
)

from wiredesk.llm.columns import let, make_struct, text_or_empty
from wiredesk.llm.reply_trees import select_best_paths

_OPEN, _SPEAKS, _CLOSE = "### ", ": ", "</turn>\n"
# Escape backslashes first, so that every backslash in the output starts an escape sequence.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ":": r"\c"}


def format_reply_trees(
    messages: DataFrame, max_branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each reply-tree path chosen by ``select_best_paths`` as one conversation.

    Returns ``tree_id``, ``branch``, ``branch_score``, the ``formatted`` text and ``loss_spans``:
    the zero-based ``start`` and ``length``, in UTF-8 bytes, of each ``trained_role`` message. Null
    texts and roles are treated as empty, and nothing is truncated.
    """
    path_cols = ["tree_id", "branch", "branch_score"]
    header = concat(
        lit(_OPEN), _escape(text_or_empty("role"), _ROLE_ESCAPES), lit(_SPEAKS)
    )
    turns = select_best_paths(messages, max_branches).withColumns(
        {"head": header, "body": _escape(text_or_empty("text"), _TEXT_ESCAPES)}
    )
    turn_text = concat("head", "body", lit(_CLOSE))
    body_length = octet_length("body")
    end_offset = F.sum(octet_length(turn_text)).over(
        Window.partitionBy(*path_cols[:2]).orderBy("position")
    )
    span = make_struct(
        start=(end_offset - len(_CLOSE) - body_length).cast("int"), length=body_length
    )
    turn = make_struct(
        position=col("position"),
        piece=turn_text,
        span=when(col("role") == trained_role, span),
    )
    return (
        turns.select(*path_cols, turn.alias("turn"))
        .groupBy(*path_cols)
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            *path_cols,
            array_join("turns.piece", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(parts: Column) -> Column:
        role = substr(parts[0], lit(len(_OPEN) + 1))
        return make_struct(
            role=_unescape(role, _ROLE_ESCAPES), text=_unescape(parts[1], _TEXT_ESCAPES)
        )

    turn_texts = array_remove(split(formatted, _CLOSE), "")
    return transform(turn_texts, lambda text: let(split(text, _SPEAKS, 2), parse_turn))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans, lambda span: substring(data, span.start + 1, span.length)
        )

    texts = let(formatted.cast("binary"), extract_spans)
    return transform(texts, lambda text: _unescape(text.cast("string"), _TEXT_ESCAPES))


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(text, {escaped: raw for raw, escaped in reversed(escapes.items())})
