"""Memory that the search for repeated lines takes in a worker."""

import tracemalloc

import numpy as np
import pyarrow as pa

from lakeops.llm import linededup


def test_gathering_shingles_holds_little_at_a_time():
    """20 MB of made-up lines pass through a few dozen MB of arrays."""
    rng = np.random.default_rng(5)
    texts = pa.array(["\n".join(" ".join(f"w{n}" for n in line) for line in rng.integers(0, 10**6, (20, 12))) for _ in range(10_000)])
    tracemalloc.start()
    try:
        parts = {part for batch in linededup.first_shingles(iter([texts]), 64, 0.8) for part in batch["part"].to_pylist()}
        assert parts == set(range(64)) and tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
