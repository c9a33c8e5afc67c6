"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "é",
    "ün",
    "ño",
    "zu",
    "bel",
    "dor",
    "fin",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two\tthree",
    "nul\x00 inside and\x0bother\x0cspaces\x1c\x85\xa0\u2003\u3000end ",
    "日本語のテキスト、絵文字 🙂🙂 e\u0301 İ ǅ ß",
    "it's 'quoted' we'll\n\n  indented\r\n<|endoftext|> and  <|endoftext|>x",
    "a" * 3000,
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark, rows, *extra_columns):
    """Create a DataFrame from ``(doc_id, text)`` rows, with a placeholder column for each name in ``extra_columns``."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extras = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns | extras))


def as_bytes(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
