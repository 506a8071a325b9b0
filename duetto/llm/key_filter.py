"""A filter of fixed size in front of a join: which rows can have a partner at all?

The keys of the smaller side mark bits of a map that goes to every task. Rows whose bit isn't
marked have no partner and need not be shuffled; of the others the join decides. The map has at
most 2**20 rows of 64 bits, however many keys there are; when it fills up, more rows pass and
nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAP_BITS = 26


def _place(columns: tuple[str, ...]) -> tuple[Column, Column]:
    """The word of the map that belongs to some columns, and the bit in it; nulls are equal."""
    place = F.shiftrightunsigned(F.xxhash64(*columns), 64 - MAP_BITS)
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def key_map(keys: DataFrame, *columns: str) -> DataFrame:
    """The marked words of the columns of keys: (word, bits)."""
    word, bit = _place(columns)
    return keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def split_by_key(rows: DataFrame, marked: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose columns may equal a marked key, and those that certainly don't; types must be those of the keys."""
    word, bit = _place(columns)
    same = (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return tuple(rows.join(F.broadcast(marked), same, how) for how in ("left_semi", "left_anti"))
