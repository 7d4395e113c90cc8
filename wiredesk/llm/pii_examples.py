"""Generate labelled PII examples by inserting synthetic values into text from an unlabelled corpus.

The synthetic values include formats the regex patterns miss, so the tagger improves recall, and
hard negatives such as dates and prices, which it learns not to tag.
"""

import random
import re
import string
from collections.abc import Sequence

from wiredesk.llm.pii_patterns import Span, find_pattern_spans

# Template placeholders: # is a digit, O an IP octet, W a word, H a hex string and K a random key.
# Only the part between angle brackets is labelled.
_PII_TEMPLATES = {
    "email": (
        "<W@W.W>",
        "<W.W@W.com>",
        "<W.##@W#.W.com>",
        "<W##@W-W.org>",
        "<W_W+W@W.co.uk>",
        "<W[at]W[dot]com>",
        "<W(at)W.org>",
        "<W.W [at] W [dot] net>",
        "mailto:<W@W.de>",
    ),
    "ip": ("<O.O.O.O>", "<O.O.O.O>", "<O.O.O.O>:####", "<O[.]O[.]O[.]O>"),
    "card": (
        "<################>",
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<#### ###### #####>",
        "<###############>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+# (###) ###-####>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<+## ## #### ####>",
        "<+###########>",
        "<+#-###-###-####>",
        "<+## # ## ## ## ##>",
    ),
    "secret": (
        'token = "<H>"',
        'W = "<H>"',
        'W_key = "<K>"',
        "W_key=<H>",
        "secret: <K>",
        "Bearer <K>",
        "password = '<K>'",
    ),
}
_NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "#.#.",
    "version #.",
    "v#.##.#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "$#,###.##",
    "#,###,###",
    "##%",
    "(####)",
    "[##]",
    "####-####",
    "+##",
    "@W",
    "W.W",
    "W-W",
    "W_W",
    "(W W)",
    '"W W"',
    'W = "W"',
    "W = ##",
    "W: W",
    "WWWW",
    "https://W.com/W",
    "W | W | W",
    "W!! W!!",
    "W*** W$$$",
    "W%%% W&&&",
    "W's",
    "W?",
    "WWWWWWWWWWWW",
    "------------",
    "............",
)
_SEPARATORS = (" ", " ", " ", " ", "\n", ", ", ". ", ".\n", "!! ", "*** ", "%%% ", "; ")
_FALLBACK_WORDS = (
    "please",
    "write",
    "to",
    "the",
    "Office",
    "about",
    "your",
    "account.",
)
_INSERTIONS = 4


def generate_labelled_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Return ``n_examples`` (text, spans) pairs that mix passage excerpts with synthetic values.

    Passage words that match a PII pattern are labelled. Other words containing a digit or an @
    are dropped, because there is no way to tell whether they are PII.
    """
    rng = random.Random(seed)
    words = [
        word
        for passage in passages
        for word in passage.split()
        if not re.search("[0-9@]", word) or find_pattern_spans(word)
    ] or list(_FALLBACK_WORDS)
    return [_generate_example(words, rng) for _ in range(n_examples)]


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(_INSERTIONS):
        offset = rng.randrange(len(words))
        for word in words[offset : offset + rng.choice((0, 1, 2, 3, 5, 8, 20))]:
            spans += [
                Span(k, len(text) + start, len(text) + end)
                for k, start, end in find_pattern_spans(word)
            ]
            text += word + ("\n" if word.endswith(".") and rng.random() < 0.3 else " ")
        if rng.random() < 0.5:
            kind = rng.choice(list(_PII_TEMPLATES))
            prefix, value, suffix = re.split(
                "[<>]", _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        else:
            text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        separator = rng.choice(_SEPARATORS)
        text += separator
    final_text = rng.choice((text.removesuffix(separator), text + rng.choice(words)))
    return final_text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: rng.choice((str, str, str, str.title, str.upper))(
            random_string(string.ascii_lowercase, 2, 9)
        ),
        "H": lambda: rng.choice((str, str, str.upper))(
            random_string("0123456789abcdef", 32, 48)
        ),
        "K": lambda: random_string(string.ascii_letters + string.digits * 2, 24, 44),
    }
    return re.sub("[#OWHK]", lambda match: generators[match[0]](), template)
