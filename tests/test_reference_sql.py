"""Each job with reference SQL returns what DuckDB computes from the same landings."""

from __future__ import annotations

import pytest

from tests import compare
from verba import jobs
from verba.plans.sql import reference_sql

NAMES = sorted(reference_sql())


def _check(spark, landing_dir, name):
    df = getattr(jobs, name)(spark, landing_dir)
    cols, duck = compare.duckdb_rows(landing_dir, reference_sql()[name])
    assert cols == df.columns
    mine = [tuple(r) for r in df.collect()]
    assert compare.multiset(mine) == compare.multiset(duck), compare.diff(mine, duck)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf01(spark, sf01, name):
    _check(spark, sf01, name)
