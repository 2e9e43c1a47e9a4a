"""Each sales query against its independently written reference SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from compare import compare
from tessera.plans import jobs
from tessera.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_tables(spark, small, name):
    assert compare(getattr(jobs, name)(spark, small), small, REFERENCE_SQL[name]) == []


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_tables(spark, odd, name):
    assert compare(getattr(jobs, name)(spark, odd), odd, REFERENCE_SQL[name]) == []
