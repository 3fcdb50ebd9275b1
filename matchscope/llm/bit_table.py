"""A fixed-size table of bits that tells tasks which values of a column matter."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def bit_table(values: DataFrame) -> Broadcast:
    """Broadcast a flag for the low 24 bits of each long in the column ``value``.

    Its size does not depend on the data. With very many values most flags are
    set, and a filter by it lets more rows through, which must do no harm.
    """
    bit = F.col("value").bitwiseAND(BITS - 1)
    cells = (
        values.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).toArrow()
    )
    words = np.zeros(BITS // 64, np.int64)
    words[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    flags = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    return values.sparkSession.sparkContext.broadcast(flags)
