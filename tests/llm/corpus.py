"""Small test corpora and helpers. All text is synthetic."""

import random
import re

PYTHON_OPERATOR_PATTERN = "EvalPython|InPandas|InArrow"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich des".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "İK ǅ ß\x1c 計画 𠮷 📰",
    "a\x0bb\x0cc\rd\x00e",
    "same " * 40,
]
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix random pseudowords with the language's function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = [
        [generate_word() for _ in range(min(12, num_words - start))]
        for start in range(0, num_words, 12)
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_sorted(df, key="doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def expected_component_ids(num_nodes: int, edges) -> list[int]:
    """Return the smallest id in the connected component of each node in ``range(num_nodes)``."""
    labels = list(range(num_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
