"""Compact bitmap sets of integer ids, for filtering a corpus without shuffling it."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

from txnrisk.operators.skew import skew_safe_join
from txnrisk.storage.workspace import Snapshot

_BIT_INDEX_BITS = 6


class IdSet:
    """The values of an integer column, including null, as a bitmap table with 64 ids per word.

    Membership is exact. Any subset of 134 million consecutive ids fits within the default broadcast
    threshold, so filtering needs no shuffle. A set whose measured size exceeds the threshold uses a
    salted shuffle join. When used as a context manager, it deletes its files on exit.
    """

    def __init__(self, ids: DataFrame, key: str):
        id_col = col(key).cast("long")
        self._word = shiftright(id_col, _BIT_INDEX_BITS).alias("_word")
        self._place = zeroifnull(id_col).bitwiseAND(2**_BIT_INDEX_BITS - 1).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("long"), self._place)
        self._words = Snapshot(
            ids.groupBy(self._word).agg(bit_or(bit_mask).alias("_bits"))
        )
        self.is_small = self._words.is_small

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._words.discard()

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (a semi join)."""
        return self._beside_words(df).filter(self._is_member()).drop("_word", "_bits")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (an anti join)."""
        return self._beside_words(df).filter(~self._is_member()).drop("_word", "_bits")

    def _beside_words(self, df: DataFrame) -> DataFrame:
        keyed_df = df.select("*", self._word)
        return skew_safe_join(
            keyed_df, self._words.rows, ["_word"], "left", self.is_small
        )

    def _is_member(self) -> Column:
        return bit_get(zeroifnull("_bits"), self._place) == 1
