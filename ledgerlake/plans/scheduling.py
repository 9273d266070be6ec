"""Recurring-definition jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import recurring as Rc
from ..sources.tables import read_table
from . import defaults
from .posting import post_once


def recurring_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return Rc.recurring_catalog(read_table(spark, folder, "recurring_defs"))


def recurring_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Rc.recurring_stats(read_table(spark, folder, "recurring_defs"))


def generate_recurring(spark: SparkSession, folder: str, root: str | None = None,
                       as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Generate the month's rows into a store (ledger rows, shared mirrors,
    last_generated) and return them, one per definition."""
    from ..session import scratch_path
    from ..sources.store import TableStore

    store = TableStore(spark, folder, root or scratch_path(spark, "recurring-store"))
    rows = generate_into(store, as_of.date())
    return rows.select(*Rc.generate_recurring(read_table(spark, folder, "recurring_defs"), as_of.date()).columns)


def generate_into(store, as_of_date: dt.date, scope: dt.date = defaults.SHARED_SCOPE_DATE) -> DataFrame:
    """Generate due recurring rows into a store: append ledger rows (new
    ids), mirror shared ones, then mark the definitions generated.

    Each definition is posted once a month, also if the job is stopped
    before the definitions are marked and then run again."""
    defs = store.read("recurring_defs")
    rows = Rc.generate_recurring(defs, as_of_date)
    posted = post_once(store, rows, "recurring", ["definition_id", "entry_date"], dt.datetime.combine(as_of_date, dt.time()), scope)
    store.replace("recurring_defs", Rc.mark_generated(defs, as_of_date))
    return posted

