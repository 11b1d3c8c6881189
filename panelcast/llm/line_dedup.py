"""Corpus-wide removal of duplicate and near-duplicate lines, such as menus, notices and quoted passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from panelcast.llm.buckets import find_shared_buckets
from panelcast.llm.corpus import (
    nest_documents,
    doc_id,
    doc_key,
    let,
    materialize,
    text_or_empty,
)
from panelcast.llm.minhash import MinHash
from panelcast.llm.shingles import Shingling
from panelcast.llm.similarity import (
    text_hash,
    cluster_similar_items,
    with_cluster_representative,
)
from panelcast.llm.verification import Jaccard

# Recall is 99.2% for pairs with a similarity of 0.8, and 99.95% at 0.85.
LINE_MINHASH = MinHash(Shingling(5, of_characters=True), bands=16, rows=6)

_LINE_ORDER = ("doc_id", "doc_key", "line")


def cluster_lines(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash = LINE_MINHASH
) -> DataFrame:
    """Return each non-blank line's ``doc_id``, ``doc_key``, 0-based ``line``, ``kept`` flag and cluster representative.

    Texts are split on line feeds. Lines whose signatures match in any band are linked if the exact Jaccard similarity
    of their character shingles is at least ``threshold``; identical lines are always linked. Each cluster keeps the
    line with the smallest ``doc_id`` (nulls last), then the smallest line number, identified by ``kept_doc_id`` and
    ``kept_line``. This also applies to duplicates within a document. Rows with the same id and text are treated as one
    document and get the same result. Lines are compared without truncation. Null texts, empty texts and empty input
    produce no rows.
    """
    exploded = docs.select(doc_id(), doc_key(), text_or_empty()).select(
        "doc_id", "doc_key", posexplode(split("text", "\n")).alias("line", "text")
    )
    lines = exploded.select("*", text_hash(col("text"))).where("item IS NOT NULL")
    line_hashes = materialize(lines.drop("text"))
    buckets = find_shared_buckets(
        lines.select("item", "text"),
        minhash.band_keys,
        line_hashes.count() * minhash.bands,
    )
    clusters = cluster_similar_items(
        lines, buckets, Jaccard(minhash.shingling, threshold)
    )
    return with_cluster_representative(line_hashes, clusters, _LINE_ORDER).selectExpr(
        *_LINE_ORDER,
        "is_first AS kept",
        "first.doc_id AS kept_doc_id",
        "first.line AS kept_line"
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_numbers, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash = LINE_MINHASH
) -> DataFrame:
    """Remove the lines that ``cluster_lines`` marks as duplicates from ``text``, preserving all rows and blank lines.

    A text with no lines to remove is left unchanged, even if null. A text with every line removed becomes empty. If
    an ``n_chars`` column exists, it is recomputed for modified texts; all other columns pass through unchanged.
    """
    duplicate_lines = (
        cluster_lines(docs, threshold, minhash)
        .where("NOT kept")
        .groupBy("doc_key")
        .agg(collect_set("line").alias("removed"))
    )
    document = col("document")
    is_changed = col("removed").isNotNull()
    text = when(is_changed, _drop_lines(document.text, col("removed"))).otherwise(
        document.text
    )
    df = nest_documents(docs, doc_key()).join(
        materialize(duplicate_lines), "doc_key", "left"
    )
    df = df.withColumn("document", document.withField("text", text))
    if "n_chars" in docs.columns:
        length = F.length(document.text).try_cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_changed, length).otherwise(document.n_chars)
        df = df.withColumn("document", document.withField("n_chars", n_chars))
    return df.select("document.*")
