import pytest

from oreflow.operators.lookup import join_lookup, join_measured


@pytest.fixture
def large_lookups(monkeypatch) -> None:
    """Simulate a large corpus by treating every lookup table as too large to broadcast."""
    for join_fn in (join_lookup, join_measured):
        monkeypatch.setattr(join_fn, "__defaults__", ("left", -1))
