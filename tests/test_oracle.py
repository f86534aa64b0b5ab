"""Every query with reference SQL gives the same rows as DuckDB on the delivered tables."""

from __future__ import annotations

import pytest

from seclog.plans import queries as Q
from seclog.plans.oracle import ORACLE_SQL
from tests.compare import diff, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    problem = diff(getattr(Q, name)(spark, root), duck(root), ORACLE_SQL[name])
    assert problem is None, problem
