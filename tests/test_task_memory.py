"""Test that a Python task's peak memory does not grow with partition size."""

import tracemalloc
from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tabweave.operators import bounds, correlation

BATCH_ROWS, NUM_FEATURES = 10_000, 15


def vectors():
    return pa.array(
        list(np.random.default_rng(0).normal(size=(BATCH_ROWS, NUM_FEATURES)))
    )


def measure_peak_bytes(task, batch, num_batches):
    tracemalloc.start()
    try:
        deque(task([batch] * num_batches), maxlen=0)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("step", ["bounds", "correlations"])
def test_statistics_peak_memory_does_not_grow_with_partition_size(step):
    task = {
        "bounds": partial(bounds._screen_blocks, bounds.SIGMAS),
        "correlations": partial(
            correlation._compute_partition_moments,
            correlation._get_pair_indices(NUM_FEATURES),
            False,
        ),
    }[step]
    batch = pa.record_batch(
        {"has_required": [True] * BATCH_ROWS, "vector": vectors(), "_vector": vectors()}
    )
    assert measure_peak_bytes(task, batch, 40) < 1.2 * measure_peak_bytes(
        task, batch, 4
    )
