"""A membership filter of fixed size, for leaving out rows that cannot meet in a later join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**24 bits are 2 MiB, however many hashes go in; a full filter only lets more rows through.
_BITS = 24


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Three places in the filter for each 64-bit hash."""
    low = np.uint64((1 << _BITS) - 1)
    return [(hashes >> np.uint64(shift)) & low for shift in (0, 20, 40)]


def hash_filter(hashes: DataFrame) -> bytes:
    """The filter of a one-column table of 64-bit hashes, built where the rows are."""

    def run(batches):
        for batch in batches:
            slots = np.unique(np.concatenate(_slots(batch.column(0).to_numpy().view(np.uint64)))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slots)], names=["slot"])

    words = (
        hashes.mapInArrow(run, "slot long")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"]
    return table.tobytes()


def unpack_filter(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").view(bool)


def passing(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be in the filter; all that are in it are among them."""
    a, b, c = _slots(hashes)
    at = np.flatnonzero(table[a])
    return at[table[b[at]] & table[c[at]]]
