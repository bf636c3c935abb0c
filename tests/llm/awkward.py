"""Small edge-case documents and test helpers. All texts are synthetic."""

import random
from collections import Counter

from stayscore.session import create_small_df

_SYLLABLES = (
    "ba co di fen gra hol is ju ka lem mo nur o pre qui ros ta ul ve win".split()
)
# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "size",
    "task",
    "words",
    "row",
    "count",
    "group",
    "identity",
    "text_hash",
    "kept",
    "quality",
    "a.b",
)
DOCUMENTS_SCHEMA = "doc_id long, text string, " + ", ".join(
    f"`{name}` string" for name in COLLIDING_COLUMNS
)


def generate_prose(seed, n_words=120):
    """Generate sentences of synthetic words, some frequent and most rare."""
    rng, sentences = random.Random(seed), []
    for start in range(0, n_words, 10):
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(min(10, n_words - start))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def generate_low_quality_text(seed):
    """Generate prose corrupted in one of four ways, selected by the seed."""
    words = generate_prose(-seed).split(" ")
    return [
        " ".join(word + "#$%&*"[i % 5] * 3 for i, word in enumerate(words)),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words) + " |",
        " ".join(word for word in words[:8] for _ in range(15)),
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  It's 12,345.6!?  They'RE 'quoted'... dogs' \n\n\nend \n",
    "Ünï ÇÖDÉ ß ẞ İstanbul ΟΔΟΣ e\u0301 µ×÷ª 日本語のテキスト 😀👩\u200d👧 \U0001d518",
    "no\xa0break\u2003em\u2028line\x85next\x1cfile\x00nul\ufeffmark \u0558\u088fx\U00011de0",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 3_000 + " " + "=" * 700 + " " * 300 + "ab" * 400,
    "same line\nsame line\n \n \nsame line\r\nsame line",
    generate_prose(1, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_prose(2)),
    (100, generate_prose(2)),
    (100, generate_prose(3)),
    (None, generate_prose(4)),
    (None, None),
    (-(2**63), generate_prose(2)),
]


def documents(spark, rows):
    return create_small_df(
        spark, [(*row, *COLLIDING_COLUMNS) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component using naive label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
