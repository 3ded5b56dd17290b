from __future__ import annotations

import pytest

from blotter.llm import corpus


@pytest.fixture
def never_broadcast(monkeypatch, many_partitions):
    """Force shuffle joins by treating every derived table as too large to broadcast."""
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")
