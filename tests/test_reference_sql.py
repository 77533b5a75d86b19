"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from campaignlens.plans import captures, changes, dashboards, listings, menus, quality
from campaignlens.reference_sql import ORACLES
from campaignlens.streaming import intake, monitoring, themes

from .conftest import as_bag, data_root, duck_views

MODULES = (dashboards, listings, quality, captures, menus, changes, themes, intake, monitoring)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("tables", ["sf0.1", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, name, tables):
    location = os.path.join(data_root(), tables)
    con = duck_views(location)
    result = con.execute(ORACLES[name])
    stated = [d[0] for d in result.description]
    want = result.fetchall()
    df = job(name)(spark, location)
    # Columns that the SQL leaves open (such as newly issued ids) are not compared.
    got = df.select(*stated).collect() if set(stated) < set(df.columns) else df.collect()
    assert len(got) == len(want)
    assert as_bag(got) == as_bag(want)
