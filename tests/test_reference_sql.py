"""Every job that has reference SQL must return exactly what the SQL returns."""

import importlib
import pkgutil

import pytest

import courtline.plans
from courtline.oracles import reference_sql

from .compare import assert_same

JOBS = {}
for info in pkgutil.iter_modules(courtline.plans.__path__):
    module = importlib.import_module(f"courtline.plans.{info.name}")
    for attr in dir(module):
        if attr.startswith("run_"):
            JOBS[attr[4:]] = getattr(module, attr)

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    assert_same(JOBS[name](spark, base), SQL[name], base)
