"""Corpus queries with production settings. Each takes a Spark session and a directory of corpus tables."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from panelcast.llm.corpus import read_corpus
from panelcast.llm.importance import classify_quality
from panelcast.llm.jaccard_join import jaccard_components
from panelcast.llm.line_dedup import remove_duplicate_lines
from panelcast.llm.mixing import Source, mix_sources
from panelcast.llm.packing import split_into_pieces, pack_pieces
from panelcast.llm.quality_rules import evaluate_quality
from panelcast.llm.token_store import write_token_store
from panelcast.llm.tokens import Vocabulary, load_vocabulary, vocabulary_path
from panelcast.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4096


def load_word_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the word-level vocabulary from ``TOKENIZER_DIR``, using id 1 as the end-of-document token."""
    return load_vocabulary(spark, vocabulary_path("word_bpe_49k.json"), end_id=1)


def repeating_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign weights to the sources by cycling through 5, 2, 1."""
    return dict(zip(sources, cycle((5, 2, 1))))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = split_into_pieces(
        read_corpus(spark, data_dir), load_word_vocabulary(spark), SEQUENCE_TOKENS
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return mix_sources(read_corpus(spark, data_dir), repeating_weights).report()


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's location, with a checksum of the token ids read back."""
    store = write_token_store(
        read_corpus(spark, data_dir),
        load_word_vocabulary(spark),
        create_scratch_folder(spark),
    )
    return _with_checksum(store.documents())


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether resampling keeps it."""
    return classify_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    ).report()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_components(
        read_corpus(spark, data_dir), shingle_words=3, threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines in the documents, keeping one line from each group of similar lines."""
    return remove_duplicate_lines(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the thresholds and the language/source outlier check."""
    return evaluate_quality(read_corpus(spark, data_dir))
