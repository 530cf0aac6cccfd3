"""Filter a wide table by a set of keys without shuffling the non-matching rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimsflow.functions.expressions import quoted
from claimsflow.operators.joins import anti_join, broadcast_if_small, semi_join
from claimsflow.session import checkpoint

# Maximum Bloom filter size in 64-bit words, so it is always small enough to broadcast.
_WORDS = 2**19


class Sieve:
    """A Bloom filter over the ``key`` columns, whose ``xxhash64`` values are ``hashes.key_hash``.

    There are no false negatives, and a false positive matches every row of its key, so exact
    operations on the candidate rows give exact results. The false positive rate is low up to a few
    million keys, then rises until the filter is saturated.

    Input rows are re-read on each use and must be deterministic.
    """

    def __init__(self, hashes: DataFrame, key: StructType):
        word_index, mask = _bloom_word_and_mask(col("key_hash"))
        words = hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._words = broadcast(checkpoint(words))
        self._key = key

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build a Bloom filter from a DataFrame containing only key columns."""
        return cls(_hash_keys(keys), keys.schema)

    @classmethod
    def of_repeats(cls, keys: DataFrame) -> "Sieve":
        """Build a Bloom filter of the duplicate keys in ``keys``. Nulls compare equal."""
        return cls(
            _hash_keys(keys).groupBy("key_hash").count().where("count > 1"), keys.schema
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._sift(rows, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(rows, "left_anti")

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        key_cols = (
            col(quoted(field.name)).try_cast(field.dataType) for field in self._key
        )
        word_index, mask = _bloom_word_and_mask(xxhash64(*key_cols))
        might_contain = (col("_word") == word_index) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(self._words, might_contain, how)


class KeySet:
    """A null-safe membership filter for wide tables, built from a DataFrame of only key columns.

    The keys are broadcast if their size (from ``key_bytes_sql``) is known to be small. Otherwise a
    Bloom filter (``Sieve``) prunes most rows before the join.
    """

    def __init__(self, keys: DataFrame, size_bytes: int | None = None):
        self._keys = (
            keys if size_bytes is None else broadcast_if_small(keys, size_bytes)
        )
        self._is_broadcast = self._keys is not keys

    def rows_in(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = rows if self._is_broadcast else self._sieve.caught(rows)
        return semi_join(candidates, self._typed_as(rows), match_nulls=True)

    def rows_outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._is_broadcast:
            return anti_join(rows, self._typed_as(rows), match_nulls=True)
        false_positives = anti_join(
            self._sieve.caught(rows), self._typed_as(rows), match_nulls=True
        )
        return self._sieve.passed(rows).union(false_positives)

    def _typed_as(self, rows: DataFrame) -> DataFrame:
        """Cast the keys to their types in ``rows``, as the joins compare type-sensitive hashes."""
        key_schema = rows.select(*map(quoted, self._keys.columns)).schema
        return self._keys.select(
            *(col(quoted(f.name)).cast(f.dataType) for f in key_schema)
        )

    @cached_property
    def _sieve(self) -> Sieve:
        return Sieve.of(self._keys)


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.select(xxhash64(*map(quoted, keys.columns)).alias("key_hash"))


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a key hash."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    return key_hash.bitwiseAND(_WORDS - 1), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
