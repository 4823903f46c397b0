import pytest


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small inputs to use the shuffle and salted joins normally used for large inputs."""
    monkeypatch.setattr("tabscout.llm.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tabscout.operators.skew.MIN_ROWS_PER_SALT", 5)
