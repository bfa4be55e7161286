"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.rows import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Null, empty, whitespace-only, a single word, unusual separators, and non-separator characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "Solo",
    "a\x0bb\x0cc  d ",
    "É\xa0é\u2028😀 \x00 \x1f \x85",
]


def make_document(doc_id, text, lang="en", source="src0") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return documents(spark, *(make_document(*pair) for pair in enumerate(texts)))


def make_random_text(seed, length: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``length`` random words. Duplicates are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(length)
    )


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def to_lowercase_bytes(text: str | None) -> bytes:
    """Encode text as UTF-8, lowercasing ASCII letters only."""
    return (text or "").encode().lower()


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its component, using brute-force pairwise checks."""
    component_ids = {}
    for start in sorted(nodes):
        stack = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return component_ids
