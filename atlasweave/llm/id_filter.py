"""A fixed-size filter of ids, to skip most unwanted rows before they are shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24
BITS_PER_ROW = 32_768  # what bitmap_construct_agg holds


def slot(ident: str) -> Column:
    """The slot of an id column, 0 to SLOTS - 1."""
    return F.pmod(F.xxhash64(ident), F.lit(SLOTS))


class IdFilter:
    """Tells which ids may be among the given ones: never no for one of them.

    The filter takes 2 MB whatever the number of ids; the more there are, the more others
    pass too, so an exact join has to follow.
    """

    def __init__(self, ids: DataFrame):
        place = ids.select(slot(ids.columns[0]).alias("slot"))
        rows = place.groupBy(F.expr(f"slot div {BITS_PER_ROW}").alias("row")).agg(F.bitmap_construct_agg(F.col("slot") % BITS_PER_ROW).alias("bits"))
        self.bits = np.zeros((SLOTS // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
        for r in rows.collect():  # at most SLOTS / BITS_PER_ROW rows
            self.bits[r["row"]] = np.frombuffer(r["bits"], np.uint8)

    def may_hold(self, slots: pd.Series) -> np.ndarray:
        at = slots.to_numpy()
        return (self.bits.ravel()[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
