"""Memory that tasks take for long batches of texts."""

import tracemalloc

import pyarrow as pa

from dimforge.llm import texts
from dimforge.llm.near_copies import shingle_sets


def test_shingles_of_a_long_batch_take_little_memory(monkeypatch):
    """8 MB of made-up words; a task looks at a small part of them at a time."""
    monkeypatch.setattr(texts, "_powers", {})
    batch = pa.record_batch({"text": [" ".join(f"w{i * j % 9973}" for j in range(700)) for i in range(2000)]})
    tracemalloc.start()
    try:
        sizes = [len(s) for block in texts.blocks([batch]) for s in shingle_sets(block, 5)]
        assert len(sizes) == 2000 and tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
