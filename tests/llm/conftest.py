from __future__ import annotations

import pytest

from siltworks.llm import blocks, census, lines


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    """Simulate a large corpus by spreading a few rows over many blocks, relays and shards."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1_500)
    monkeypatch.setattr(census, "TEXT_BYTES_PER_SHARD", 2_000)
    monkeypatch.setattr(census, "MOST_DIRECT_SHARDS", 3)
    monkeypatch.setattr(lines, "WORDS_PER_SHARD", 16)
