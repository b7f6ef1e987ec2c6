"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that loads the rows of a sample table by name."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
