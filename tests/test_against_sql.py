"""Every query that has reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import data_dir, duck, rows_of_duck, rows_of_spark, same_rows

MODULES = ["plans.stocks", "plans.feeds", "plans.weather", "plans.monitoring", "plans.books",
           "plans.robots", "plans.bicycles", "plans.patches", "plans.commits"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tempora.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((m, attr[:-4].lower()))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def connections():
    return {sf: duck(data_dir(sf)) for sf in ("sf0.01", "odd")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, connections, sf, module, name):
    mod = importlib.import_module(f"tempora.{module}")
    got = rows_of_spark(getattr(mod, name)(spark, data_dir(sf)))
    want = rows_of_duck(connections[sf], getattr(mod, name.upper() + "_SQL"))
    assert same_rows(got, want) is None


def test_every_sql_backed_query_is_covered():
    assert len(CASES) >= 70
