"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus table directory. Its result is checkpointed
as Parquet in the cluster's shared directory, so losing an executor recomputes at most one stage.
Texts are never truncated. Every stage but the last preserves its input columns, regardless of their names; the last
ignores extra columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.corpus import WORD_PATTERN, read_corpus, text_or_empty
from panelcast.llm.importance import classify_quality
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.line_dedup import remove_duplicate_lines
from panelcast.llm.mixing import mix_sources
from panelcast.llm.packing import split_into_pieces, assemble_sequences, pack_pieces
from panelcast.llm.queries import (
    SEQUENCE_TOKENS,
    repeating_weights,
    load_word_vocabulary,
)
from panelcast.session import build_session
from panelcast.sources.files import TemporaryFolder
from panelcast.sources.scratch import scratch_scope, get_shared_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled good, using importance resampling. Keep all if none is labelled.

    Null and empty texts are neutral, seeded noise breaks ties, and duplicate rows are kept or dropped together.
    """
    return classify_quality(docs, read_corpus(spark, sf_dir, "labels")).documents()


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, then drop documents with null text or no remaining words.

    A line is kept in the document with the smallest id, nulls last. Duplicate rows count as one document, so they
    keep the same lines.
    """
    return remove_duplicate_lines(docs).where(text_or_empty().rlike(WORD_PATTERN))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group that is linked by 80% similarity of five-word shingles.

    A repeated row stays once. Null and empty texts are linked to nothing, and stay.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so that the sources (nulls last) follow the repeating weights 5, 2, 1.

    A document appears up to three times with its original id. Documents with no words are dropped, and duplicate
    rows are sampled together.
    """
    return mix_sources(docs, repeating_weights).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its pieces into sequences. Return one row per piece, with its token ids.

    Duplicates are packed separately, a null or empty text encodes to just the end token, and a text is split only
    if it exceeds the sequence length.
    """
    return pack_pieces(
        split_into_pieces(docs, load_word_vocabulary(spark), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The result is readable until the application ends.

    When a stage finishes, its scratch tables and the previous stage's output are deleted.
    """
    docs = read_corpus(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, get_shared_folder(spark))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/{name}")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(f"{stage_dir.path}/{name}")
        previous_dir = stage_dir
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, and write one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(arguments)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
