"""Input table fixtures for evaluating the model-based operators."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Sample tables with 10,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
