"""The common-seed search keeps memory usage low on repetitive or duplicated text."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from cartlake.llm.passages import PassageRules
from cartlake.llm.seeds import _Blocks

SEEDING = PassageRules().seeding


def test_sketching_long_repetitive_text_has_low_peak_memory():
    size = 10_000
    hash_pattern = np.arange(0, 250, 10) << 32
    segment = {
        "doc_id": 1,
        "version": 0,
        "start": 0,
        "starts": np.arange(size, dtype=np.int32).tobytes(),
        "hashes": np.resize(hash_pattern, size).tobytes(),
        "leads": np.ones(size, bool).tobytes(),
        "uncut": np.ones(size, bool).tobytes(),
        "holds": True,
    }
    blocks = _Blocks(SEEDING, pa.RecordBatch.from_pylist([segment]))
    chunk = next(blocks.lots(np.arange(size)))
    target_hashes = pd.Index(blocks.keys(chunk)["hash"].view(np.uint64)).unique()
    tracemalloc.start()
    try:
        records = blocks.sketched(chunk, target_hashes, SEEDING.least_shared)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    sketches = np.column_stack([records[f"sketch{i}"] for i in range(4)])
    assert set(records["hash"].view(np.uint64)) == set(target_hashes)
    assert set(np.unpackbits(sketches.view(np.uint8), 1).sum(1)) == {len(hash_pattern)}
    assert peak_bytes < 150 * 2**20
