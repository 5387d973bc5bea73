"""A bitmap that says which of many 64-bit numbers may be in a set, small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64-bit words of the largest bitmap: 16 MB. Larger sets fill it more, so it rules out less but is never wrong.
MOST_WORDS = 1 << 21


def member_bits(numbers: DataFrame) -> np.ndarray:
    """The bitmap of the numbers in the only column of ``numbers``, with a 64-bit word for each while there is room.

    They come as Arrow columns whatever the session's settings: a Python object for each row would take many times the bitmap.
    """
    number = numbers.columns[0]
    size = 1 << min(numbers.count(), MOST_WORDS - 1).bit_length()
    found = (numbers.groupBy(F.expr(f"({number} >> 6) & {size - 1}").cast("long").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST({number} & 63 AS int))")).alias("bits")).toArrow())
    words = np.zeros(size, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def may_be_member(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """False for ``numbers`` (unsigned) that are not in the set; True for all others and a few of those."""
    word = bits[(numbers >> np.uint64(6)) & np.uint64(len(bits) - 1)]
    return (word >> (numbers & np.uint64(63))) & np.uint64(1) == 1
