"""Every query that has reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from mailyard import jobs
from mailyard.sql import names, reference_sql
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, sf001, duck, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), duck, reference_sql(name))


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job = getattr(jobs, name)
    assert_same(job(spark, odd_dir), duck_odd, reference_sql(name))
