"""Odd texts that every corpus operator must take."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated and very long texts."""
    return [None, "", " \n\t\n", "one", "one", "a\x1cb\x85c　d", "é" * 70_000, "word " * 40_000, "\n" * 500, "0" * 50_000]
