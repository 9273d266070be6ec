"""Every query with reference SQL must return exactly the SQL's rows."""

import importlib
import pkgutil

import pytest

import ledgerlake.plans
from ledgerlake.operators import sql as ref_sql

from .oracle import assert_same


def _job(name):
    for mod in pkgutil.iter_modules(ledgerlake.plans.__path__):
        module = importlib.import_module(f"ledgerlake.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", ref_sql.names())
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(_job(name)(spark, sf_dir), sf_dir, ref_sql.load(name))


@pytest.mark.parametrize("name", ref_sql.names())
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    assert_same(_job(name)(spark, folder), folder, ref_sql.load(name))
