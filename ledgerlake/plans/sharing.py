"""Shared-expense report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import shared as S
from ..sources.tables import read_table
from . import defaults


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "split_entries")


def shared_ledger(spark: SparkSession, folder: str, fiscal_year: int = defaults.FISCAL_YEAR) -> DataFrame:
    return S.shared_ledger(_split(spark, folder), fiscal_year)


def shared_summary(spark: SparkSession, folder: str, fiscal_year: int = defaults.FISCAL_YEAR) -> DataFrame:
    return S.shared_summary(_split(spark, folder), fiscal_year)


def fiscal_years(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return S.fiscal_years(_split(spark, folder), as_of.date())


def shared_balances_all_years(spark: SparkSession, folder: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    return S.shared_balances_all_years(_split(spark, folder), as_of.date())
