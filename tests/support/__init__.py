"""Shared test helpers: synthetic mortgage books, result comparisons and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.brute_force", "tests.support.compare")
