"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

# Exercise the large-scale code paths with blocks that hold only three short texts.
TINY_BLOCK_SETTINGS = {"spark.panelcast.blockBytes": "3072"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "two words",
    "no break spaces \x1c\x85 here",
    "ÉCOLE école İstanbul J̌ é. ΟΔΟΣ 漢字 😀😀, \x00",
    "it's they'RE. a.b,c!d 3.14 x'sy <|endoftext|> <|ENDOFTEXT|> end<|startoftext|>.",
    "line\r\nline\r\n\n\nline",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc_key item key root tile first line document removed slice slices count size target shard turn tag row "
    "rank kept peers x0 distance owner matches start offset length ids words"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` rows, with optional language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    columns = {
        name: pa.array([row[i] for row in full_rows], dtype)
        for i, (name, dtype) in enumerate(DOCUMENT_TYPES.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CLASHING_COLUMNS, "dotted.name")}
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words mixed with stop words, with occasional capitals and full stops."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe da gu shi on el ar".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "a", "in"])
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return rng.choices([word, word.capitalize(), f"{word}."], [8, 1, 1])[0]

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"new{rng.randrange(3)}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: Sequence, width: int) -> set[tuple]:
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def word_shingles(text: str | None, width: int) -> set[tuple]:
    return ngrams(words((text or "").translate(_LOWER_CASE)), width)


def find_similar_pairs(sets: Sequence[set], threshold: str) -> list[tuple[int, int]]:
    """Return the index pairs of all non-empty sets whose Jaccard similarity is at least ``threshold``."""
    min_similarity = Fraction(threshold)
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and overlap >= min_similarity * (len(sets[i]) + len(sets[j]) - overlap)
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Sequence[tuple]
) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
