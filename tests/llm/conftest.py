"""Helpers for small hand-made text tables."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table, with an extra column, from (doc_id, text) pairs."""
    def build(rows):
        return spark.createDataFrame([(i, text, "x") for i, text in rows],
                                     "doc_id bigint, text string, node string").repartition(3)
    return build
