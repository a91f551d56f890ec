"""Memory that a worker needs for long batches, and what it keeps between stages."""

import gc
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import decontamination, near_dedup, word_tables
from marginbook.llm.frames import slices


def _templates(part):
    decontamination._rows(part, 8, "doc_id", np.zeros(1 << (decontamination.FILTER_BITS - 3), np.uint8))


def _shingles(part):
    near_dedup.signatures(near_dedup.shingle_sets(part.column("text"), 5))


@pytest.mark.parametrize("module, step", [(decontamination, _templates), (near_dedup, _shingles)])
def test_a_long_batch_is_handled_in_little_memory(module, step):
    # Invented texts, 8 MB in all.
    texts = [" ".join(f"word{i * k % 997}" for k in range(1, 500)) for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        for part in slices(iter([batch]), module.SLICE):
            step(part)
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_tables_of_an_earlier_model_are_let_go():
    class Table:
        pass

    one, other = object(), object()
    table = word_tables.kept_for(one, Table)
    assert word_tables.kept_for(one, Table) is table
    gone = weakref.ref(table)
    del table
    word_tables.kept_for(other, Table)
    gc.collect()
    assert gone() is None
