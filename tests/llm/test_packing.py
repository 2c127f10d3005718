"""Packed sequences leave a block in small batches."""

import numpy as np

from kestrel.llm.packing import SEQUENCES_PER_BATCH, packed_batches


def test_a_block_is_handed_on_in_parts():
    pieces = [(i, 0, np.full(1 + i % 8, i, "<u4")) for i in range(2000)]
    batches = list(packed_batches(pieces, 8, 9999))
    assert len(batches) > 1 and max(b.num_rows for b in batches) <= SEQUENCES_PER_BATCH
    rows = [row for b in batches for row in b.to_pylist()]
    assert sorted(d for row in rows for d in row["doc_ids"]) == list(range(2000))
    assert sum(row["n_tokens"] for row in rows) == sum(len(ids) for _, _, ids in pieces)
