"""A filter that tells which rows may have one of many names, small enough for every task.

Joins exchange all rows of both tables, also the long texts that find no partner. A filter of the wanted names
leaves out nearly all of these before the exchange. It never leaves out a wanted row, and the join that follows drops
the few others that it lets pass. It has up to 8 MB, however many names there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About one unwanted name in so many passes.
SELECTIVE = 16
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 26


def filter_of(names: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Tells for an array of names which may be among ``names``, a table of one column of 64-bit hashes."""
    names = names.toDF("name")
    bits = min(max(LEAST_BITS, 1 << (SELECTIVE * names.count()).bit_length()), MOST_BITS)
    place = F.col("name").bitwiseAND(F.lit(bits - 1)) + 1
    parts = names.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")) \
        .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    told = np.zeros(bits // 8, dtype=np.uint8)
    for part in parts:
        begin = (part["part"] - 1) * len(part["bits"])
        told[begin:begin + len(part["bits"])] = np.frombuffer(part["bits"], dtype=np.uint8)

    def may_be_named(some: np.ndarray) -> np.ndarray:
        at = some & (bits - 1)
        return (told[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    return may_be_named


def may_be_in(names: DataFrame) -> Callable[[Column], Column]:
    """The same as a condition on a column of hashes that are never null."""
    may_be_named = filter_of(names)

    def told(some: pd.Series) -> pd.Series:
        return pd.Series(may_be_named(some.to_numpy()))

    return F.pandas_udf(told, "boolean")
