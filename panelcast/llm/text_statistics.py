"""Counts that describe the form of a text, computed within each row by built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from panelcast.llm.corpus import WORD_PATTERN, doc_id, let, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values of an array whose key another one has too, found as neighbours after sorting."""

    def neighbours(in_order: Column) -> Column:
        def has_twin(value: Column, place: Column) -> Column:
            return (key(value) == key(get(in_order, place - 1))) | (
                key(value) == key(get(in_order, place + 1))
            )

        return F.filter(in_order, has_twin)

    return let(sort_array(values), neighbours)


def count_repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text has twice or more, first occurrences included.

    Each window is packed into one number, its hash above its start, which is quick to sort. Only windows that share
    their hash are then spelled out and compared, so the count is exact and takes n log n time.
    """

    def count(words: Column) -> Column:
        def window(start: Column) -> list[Column]:
            return [words[start + step] for step in range(width)]

        def packed(start: Column) -> Column:
            return shiftleft(F.hash(*window(start)).cast("bigint"), 32) + start

        def spelled(number: Column) -> Column:
            start = number.bitwiseAND(2**31 - 1).cast("int")
            return struct(
                concat_ws(" ", *window(start)).alias("words"), start.alias("start")
            )

        numbers = transform(sequence(lit(0), size(words) - width), packed)
        suspects = _values_with_duplicate_keys(
            numbers, lambda number: shiftright(number, 32)
        )
        repeats = _values_with_duplicate_keys(
            transform(suspects, spelled), lambda each: each.words
        )
        covered = transform(
            repeats, lambda each: array(*(each.start + step for step in range(width)))
        )
        return when(
            size(words) > width, size(array_distinct(flatten(covered)))
        ).otherwise(0)

    return let(words, count)


def text_statistics(docs: DataFrame, *carried: Column) -> DataFrame:
    """For each row, its ``doc_id``, the ``carried`` columns, and these counts over its whole text (null: all 0).

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the lines with a word that
    equal an earlier line; ``n_repeat_words``, see ``repeated_words``; ``n_lines`` with a word; ``n_capitals``.
    """
    known = docs.select(doc_id(), *carried).columns
    parts = docs.select(doc_id(), *carried, text_or_empty()).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(UPPERCASE_PATTERN)),
    }
    return parts.select(
        *known, *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
