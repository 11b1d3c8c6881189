"""MinHash document fingerprints and near-duplicate clustering with locality-sensitive hashing (LSH)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lit, sequence, size, struct
from pyspark.sql.types import BinaryType

from panelcast.llm.arrays import Ragged
from panelcast.llm.buckets import find_shared_buckets
from panelcast.llm.corpus import doc_id, let, materialize, text_or_empty
from panelcast.llm.minhash import MinHash
from panelcast.llm.shingles import Shingling
from panelcast.llm.similarity import (
    text_hash,
    cluster_similar_items,
    with_cluster_representative,
)
from panelcast.llm.verification import Jaccard

# Recall is 99.98% for pairs with a similarity of 0.8; at 0.9, only one pair in ten million is missed.
DOCUMENT_MINHASH = MinHash(Shingling(5), bands=22, rows=5)

_VALUE_BYTES = 4


def fingerprint(text: Column, minhash: MinHash = DOCUMENT_MINHASH) -> Column:
    """Compute the MinHash signature of the full text, packed into a binary column as big-endian 32-bit values.

    Fingerprints are deterministic across runs. Null, empty and blank texts all get the fingerprint with every bit set.
    """

    def signatures(texts: pa.Array) -> pa.Array:
        values = minhash.signatures(texts.fill_null(""))
        return Ragged(
            values.ravel(), np.arange(len(values) + 1) * values.shape[1]
        ).as_bytes(f">u{_VALUE_BYTES}")

    return arrow_udf(signatures, BinaryType())(text)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Return the fraction of matching values in two fingerprints, an unbiased estimate of Jaccard similarity."""

    def match_fraction(pair: Column) -> Column:
        positions = sequence(lit(1), length(pair.one), lit(_VALUE_BYTES))
        width = lit(_VALUE_BYTES)
        matches = F.filter(
            positions,
            lambda pos: pair.one.substr(pos, width) == pair.other.substr(pos, width),
        )
        return size(matches) * _VALUE_BYTES / length(pair.other)

    return let(struct(left.alias("one"), right.alias("other")), match_fraction)


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash = DOCUMENT_MINHASH
) -> DataFrame:
    """For each row, its ``doc_id`` and as ``class_id`` the smallest id among the documents it is connected to.

    Documents whose fingerprints agree in a band are candidates, and are linked if the exact Jaccard similarity of
    their shingles reaches ``threshold``. So no link is false, and ``minhash.recall`` says how many are found. No
    bucket is capped and no text is cut. A null, empty or blank text is linked to nothing; repeated rows are copies like
    any others; a class is named by a null id only if it has no other. Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(doc_id(), text_hash(text_or_empty()), text_or_empty())
    doc_hashes = materialize(texts.drop("text"))
    non_blank = texts.where("item IS NOT NULL")
    buckets = find_shared_buckets(
        non_blank.drop("doc_id"), minhash.band_keys, doc_hashes.count() * minhash.bands
    )
    clusters = cluster_similar_items(
        non_blank, buckets, Jaccard(minhash.shingling, threshold)
    )
    return with_cluster_representative(doc_hashes, clusters, ["doc_id"]).select(
        "doc_id", col("first.doc_id").alias("class_id")
    )
