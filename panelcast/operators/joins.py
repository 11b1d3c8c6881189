"""Skew-resistant joins between a large DataFrame and lookup tables with one row per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from panelcast.sources.scratch import checkpoint, materialise

# Session config keys and their defaults.
BROADCAST_BYTES = ("spark.panelcast.broadcastBytes", str(64 * 1024 * 1024))
ROWS_PER_SALT = ("spark.panelcast.rowsPerSlice", "50000")

# Limits on the broadcast list of salted keys and on the number of replicas of each lookup row.
MAX_SALTED_KEYS = 10_000
MAX_SALT_BUCKETS = 20_000
# Size of one 64-bit Bloom filter word as a broadcast hash table row, and the number of bits each key sets in its word.
_WORD_BYTES = 64
_BITS_PER_KEY = 3


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup``, salting the most skewed keys to spread their rows across tasks.

    Each hot key is split by a hash of ``row_id`` into salt buckets in proportion to its row count, and its lookup row
    is replicated per bucket. Other keys get one bucket. Rows with a null key never match and are distributed by hash.
    Spark's skew join optimisation does not apply when ``lookup`` comes directly from an aggregation on the join key.
    The keys of ``df`` are scanned twice, unless the caller provides ``counts`` for the potentially hot keys.
    """
    keys = list(keys)
    rows_per_salt = int(df.sparkSession.conf.get(*ROWS_PER_SALT))
    hot_keys = broadcast(
        (df.groupBy(*keys).count() if counts is None else counts)
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            least(ceil(col("count") / rows_per_salt), lit(MAX_SALT_BUCKETS)).alias(
                "slices"
            ),
        )
    )
    num_salts = coalesce("slices", lit(1))
    row_hash = xxhash64(*row_id)
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    salted = df.join(hot_keys, keys, "left").withColumn(
        "slice", when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("slices")
        .join(replicated.drop("slices"), [*keys, "slice"], how)
        .drop("slice")
    )


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings, and numeric arrays and structs."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for column in df.schema:
        match column.dataType:
            case StringType():
                size_exprs.append(f"coalesce(octet_length({column.name}), 0L)")
            case ArrayType():
                size_exprs.append(f"8L * coalesce(array_size({column.name}) + 2, 0)")
            case StructType() as fields:
                size_exprs.append(str(8 * (len(fields) + 1)))
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


@dataclass(frozen=True)
class Lookup:
    """A table with one row per key, whose measured size determines whether it is broadcast or shuffled."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialise the table and measure its size."""
        materialised = materialise(table)
        return cls(materialised, _size_in_bytes(materialised))

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size <= int(self.table.sparkSession.conf.get(*BROADCAST_BYTES))

    def where(self, condition: Column) -> "Lookup":
        """Filter the rows, measuring the size again only if the unfiltered table is too large to broadcast."""
        filtered = self.table.where(condition)
        return Lookup(
            filtered, self.size if self.is_small else _size_in_bytes(filtered)
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Select columns, keeping the original size as an upper bound."""
        return replace(self, table=self.table.select(*columns))

    def revised(self, table: DataFrame) -> "Lookup":
        """Checkpoint the next iteration's table. Only its numeric values change, so the measured size is reused."""
        return replace(self, table=checkpoint(table))

    def attach(
        self, df: DataFrame, keys: Sequence[str], row_id: Sequence[str]
    ) -> DataFrame:
        """Left-join ``df``, whose rows ``row_id`` identifies, to this table. For several, see ``join_lookups``."""
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), "left")
        return salted_join(df, self.table, keys, row_id)

    def as_screen(self) -> Callable[[DataFrame], DataFrame]:
        """Return a shuffle-free prefilter that keeps every row ``as_filter`` would, plus a few false positives.

        It uses a Bloom filter that stays within the broadcast threshold regardless of this table's size.
        """
        num_words = (
            min(self.size, int(self.table.sparkSession.conf.get(*BROADCAST_BYTES)))
            // _WORD_BYTES
        )
        if num_words < 1:
            return lambda df: df
        key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in self.table.dtypes)})"
        word = expr(f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})")
        bit_positions = (
            f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
        )
        mask = expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        bloom = materialise(
            self.table.groupBy(word.alias("screen_word")).agg(
                bit_or(mask).alias("screen_bits")
            )
        )
        might_contain = (word == col("screen_word")) & (
            mask.bitwiseAND(col("screen_bits")) == mask
        )
        return lambda df: df.join(broadcast(bloom), might_contain, "left_semi")

    def as_filter(self, row_id: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
        """Return a function that semi-joins a DataFrame to this table on all of the table's columns."""
        keys = self.table.columns
        if self.is_small:
            return lambda df: df.join(broadcast(self.table), keys, "left_semi")
        prefilter = self.as_screen()
        if set(row_id) <= set(keys):
            return lambda df: prefilter(df).join(self.table, keys, "left_semi")
        return lambda df: salted_join(
            prefilter(df), self.table, keys, row_id, "left_semi"
        )


def join_lookups(
    df: DataFrame,
    lookups: Sequence[tuple[Lookup, Sequence[str]]],
    row_id: Sequence[str],
) -> DataFrame:
    """Left-join ``df`` to several lookups, each on its own join keys, shuffling ``df`` at most once.

    Lookups that are too large to broadcast are first joined to the distinct combinations of their keys in ``df``.
    Keys such as district, school and grade have far fewer combinations than there are rows.
    """
    if large_lookups := [
        (lookup, keys) for lookup, keys in lookups if not lookup.is_small
    ]:
        all_keys = list(dict.fromkeys(key for _, keys in large_lookups for key in keys))
        combined = df.select(*all_keys).distinct()
        for lookup, keys in large_lookups:
            combined = lookup.attach(materialise(combined), keys, all_keys)
        # Join on a struct so that a null in one lookup's key does not prevent the other lookups from matching.
        keyed_df, keyed_lookup = (
            table.withColumn("combination", struct(*all_keys))
            for table in (df, combined)
        )
        df = salted_join(
            keyed_df, keyed_lookup.drop(*all_keys), ["combination"], row_id
        ).drop("combination")
    for lookup, keys in lookups:
        if lookup.is_small:
            df = lookup.attach(df, keys, row_id)
    return df
