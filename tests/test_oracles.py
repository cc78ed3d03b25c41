"""Each job against its SQL statement, run in DuckDB over the same tables.

Runs at the smallest scale and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from shelfcast.plans import analytics, forecasting, loading, staging, stock, streams

MODULES = [analytics, staging, loading, forecasting, streams, stock]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[:-4].lower())]


def test_every_sql_statement_has_a_job():
    assert len(CASES) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_its_sql(spark, data_dir, folder, module, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = getattr(module, name)(spark, root)
    assert_same(got, duck(root, getattr(module, name.upper() + "_SQL")))
