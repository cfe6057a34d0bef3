"""Vectors in a table column: read a batch at a time as a matrix, and packed as whole numbers to be stored or shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WIDTHS = (np.int16, np.int32, np.int64)


def common_size(vectors: DataFrame, column: str) -> int:
    """The number of entries that most vectors have (the smaller one, if two are as common), 0 without any."""
    sizes = vectors.select(F.size(column).alias("entries")).where("entries > 0").groupBy("entries").agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), "entries").first()
    return most.entries if most else 0


def whole_steps(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * entry)`` of each usable vector as a row of whole numbers, and the places of these vectors.

    Unusable are null vectors, those of another size, and those with an entry that is null, not finite or so large
    that its steps aren't exact.
    """
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False))
    entries = pc.list_flatten(vectors.take(pa.array(places))).cast(pa.float64())
    steps = np.floor(entries.to_numpy(zero_copy_only=False).reshape(len(places), size) * scale)
    with np.errstate(invalid="ignore"):
        exact = (np.abs(steps) < 2.0**53).all(1)  # false for what isn't a number
    return places[exact], steps[exact].astype(np.int64)


def pack(rows: np.ndarray) -> pa.Array:
    """Each row of whole numbers as bytes, in the narrowest width that holds it, so that equal rows have equal bytes."""
    packed = np.empty(len(rows), object)
    largest, least = np.abs(rows).max(1, initial=0), 0
    for width in _WIDTHS:
        most = np.iinfo(width).max
        held = np.flatnonzero((largest >= least) & (largest <= most))
        for place, row in zip(held, rows[held].astype(width)):
            packed[place] = row.tobytes()
        least = most + 1
    return pa.array(packed, pa.binary())


def unpack(packed: pa.Array, size: int) -> np.ndarray:
    """The rows of whole numbers that ``pack`` wrote."""
    widths = pc.binary_length(packed).to_numpy(zero_copy_only=False) // max(size, 1)
    rows = np.zeros((len(packed), size), np.int64)
    for width in _WIDTHS:
        held = np.flatnonzero(widths == np.dtype(width).itemsize)
        if len(held):
            rows[held] = np.frombuffer(b"".join(packed.take(pa.array(held)).to_pylist()), width).reshape(-1, size)
    return rows
