"""Join pre-filter that avoids shuffling most documents when only a few can match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum bitmap size in 64-bit words, regardless of the number of ids.
BITMAP_WORDS = 1 << 21


class IdFilter:
    """A broadcast, single-hash Bloom filter over the ``doc_id`` values of a materialised table.

    It only limits which rows enter a join and never changes the result. With hundreds of millions
    of ids the bitmap saturates, and eventually all rows are shuffled as if there were no filter.
    """

    def __init__(self, ids: DataFrame):
        word_index, bit_mask = _bitmap_position(F.col("doc_id"))
        self.bitmap = ids.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose id is in the filter, plus any false positives."""
        return self._probe(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``possible``: rows whose id is definitely not in the filter."""
        return self._probe(rows, "left_anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bit_mask = _bitmap_position(F.col("rows.doc_id"))
        is_set = (F.col("bitmap.word") == word_index) & (
            F.col("bitmap.bits").bitwiseAND(bit_mask) != 0
        )
        return rows.alias("rows").join(
            F.broadcast(self.bitmap).alias("bitmap"), is_set, how
        )


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    id_hash = F.xxhash64(doc_id.cast("bigint"))
    bit_index = F.shiftrightunsigned(id_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return F.pmod(id_hash, F.lit(BITMAP_WORDS)), bit_mask
