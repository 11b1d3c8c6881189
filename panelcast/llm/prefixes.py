"""Prefix filtering with token combinations: any two sufficiently similar sets are guaranteed to share a signature.

Tokens are ordered globally by ascending frequency. At most ``n - ceil(t * n)`` of a set's ``n`` tokens can be missing
from a match with Jaccard similarity ``t``, so standard prefix filtering indexes one token more than that. However, a
frequent token in a prefix makes every set that contains it a candidate. Here tokens are grouped into frequency
classes, and class ``k`` is indexed by combinations of ``k`` tokens. A set that shares no combination has at most
``k - 1`` of the class's tokens, so the prefix is extended until the other tokens exceed the number a match may lack.

See Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text", SIGMOD 2016.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np

from panelcast.llm.shingles import mix64

# Minimum frequency levels for indexing tokens as pairs (in over 16 sets) and as triples (in over 1,024 sets).
_CLASS_LEVELS = (5, 11)
# Tokens per cell that do not count towards the prefix, summed over classes: one for pairs and two for triples.
_EXTRA_TOKENS = 3


def frequency_levels(frequencies: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(n))`` for each token that occurs in ``n`` sets. Level 0 means it is unique to one set."""
    return np.ceil(np.log2(frequencies)).astype(np.int8)


def _cell_count(size_class: int, threshold: Fraction) -> int:
    """Return the number of cells (hash buckets) per class, chosen to limit the tokens and combinations per cell.

    The count is small enough for every set in the size class to complete its prefix. 0 means that all tokens are
    indexed individually.
    """
    min_size = 2**size_class
    return min(
        math.ceil((1 - threshold) * min_size / 2),
        (math.ceil(threshold * min_size) - 1) // _EXTRA_TOKENS,
    )


def _combinations(
    tokens: np.ndarray, levels: np.ndarray, required_misses: int, cell_count: int
) -> Iterator[int]:
    """Yield the sum of each token combination in the prefix.

    The prefix ends as soon as a set that shares none of its combinations must lack ``required_misses`` tokens.
    """
    classes = 1 + np.searchsorted(_CLASS_LEVELS, levels, "right") * (cell_count > 0)
    cells = defaultdict(list)
    for token, combination_size in zip(tokens.tolist(), classes.tolist()):
        cell = (
            cells[combination_size, token % cell_count] if combination_size > 1 else []
        )
        yield from (
            token + sum(others) for others in combinations(cell, combination_size - 1)
        )
        cell.append(token)
        required_misses -= len(cell) >= combination_size
        if not required_misses:
            return


def prefix_keys(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Compute the prefix-filter join keys for a sorted token set with the given frequency levels.

    Two sets are joined in the size class (power of two) of the smaller one, so a set emits keys for every size class
    that could contain a smaller match. Tokens unique to this set count towards the prefix but need no key.
    """
    min_overlap = math.ceil(threshold * len(tokens))
    num_singletons = int(np.count_nonzero(levels == 0))
    required_misses = len(tokens) - min_overlap + 1 - num_singletons
    if required_misses <= 0 or not len(tokens):
        return np.empty(0, np.uint64)
    order = np.argsort(levels, kind="stable")[num_singletons:]
    keys = [
        (signature + size_class) % 2**64
        for size_class in range(min_overlap.bit_length() - 1, len(tokens).bit_length())
        for signature in _combinations(
            tokens[order],
            levels[order],
            required_misses,
            _cell_count(size_class, threshold),
        )
    ]
    return mix64(np.array(keys, np.uint64))
