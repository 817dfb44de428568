"""Small test corpora. All text is synthetic, including the toxic and low-quality examples."""

from __future__ import annotations

import random
from itertools import product

import pyarrow.parquet as pq

from tillhouse.operators.frames import literal_frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
WORDS = [
    "".join(letters)
    for letters in product("bdklmnprst", "aeiouä", "lnrs", ("", "a", "en", "ion"))
]
# Column names used internally by the operators, including case variants and a name that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "identity",
        "Digest",
        "keep_id",
        "kept",
        "size",
        "sort_key",
        "key_range",
        "score",
        "label",
        "node",
        "block",
    ),
    *(
        "chain",
        "link",
        "text_hash",
        "token_ids",
        "shuffle_key",
        "target",
        "marks",
        "shard",
        "odd.name",
    ),
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=num_words)
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in words
    )


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return literal_frame(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"map('theirs', 1) AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, ties, and duplicate texts and rows."""
    base_text = generate_text(120, 1)
    return [
        (1, base_text, "web"),
        (1, base_text, "web"),
        (2, base_text.upper().replace("Ä", "ä"), "books"),
        (3, base_text.upper(), "books"),
        (4, None, None),
        (5, "", "web"),
        (6, " \t\n\x0b\x0c\r ", "Web"),
        (7, generate_text(60_000, 2) + " " + base_text, "books"),
        (8, "one", None),
        (9, "two words \x00 🙂 日本語のテキスト", "ünï"),
        (9, generate_text(30, 3), "web"),
        (None, base_text, "web"),
        (None, generate_text(40, 4), None),
        (-(2**63), "x" * 300, "web"),
        (2**63 - 1, "x" * 200, "web"),
    ]


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def reference_component_ids(ids: list, edges) -> list:
    """Return the smallest non-null ID in each node's connected component. ``edges`` are index pairs into ``ids``."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in list(components[dst]):
                components[member] = components[src]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
