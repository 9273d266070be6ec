"""Categorization jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import categorize as C
from ..operators import review as R
from ..operators import rule_review as RR
from ..sources.tables import read_table


def _rules(spark: SparkSession, folder: str) -> C.RuleSet:
    return C.RuleSet(read_table(spark, folder, "keyword_rules"))


def normalize_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize_descriptions(read_table(spark, folder, "bank_txns"))


def extract_merchant_keys(spark: SparkSession, folder: str) -> DataFrame:
    return C.extract_merchant_keys(read_table(spark, folder, "ledger_entries"))


def match_rules(spark: SparkSession, folder: str) -> DataFrame:
    return C.match_rules(read_table(spark, folder, "bank_txns"), _rules(spark, folder))


def apply_amount_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return C.match_rules(read_table(spark, folder, "bank_txns"), _rules(spark, folder), apply_overrides=True)


def merchant_memory(spark: SparkSession, folder: str) -> DataFrame:
    memory = C.build_memory(read_table(spark, folder, "ledger_entries"))
    return C.memory_lookup(read_table(spark, folder, "bank_txns"), memory)


def categorize(spark: SparkSession, folder: str) -> DataFrame:
    return C.categorize(read_table(spark, folder, "bank_txns"), _rules(spark, folder))


def rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return C.rule_catalog(read_table(spark, folder, "keyword_rules"))


def unidentified_entries(spark: SparkSession, folder: str) -> DataFrame:
    return C.unidentified_entries(read_table(spark, folder, "ledger_entries"), _rules(spark, folder))


def rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    return C.rule_failures(read_table(spark, folder, "ledger_entries"), _rules(spark, folder))


def unidentified_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.unidentified_summary(read_table(spark, folder, "ledger_entries"), _rules(spark, folder))


def rule_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.rule_failure_summary(read_table(spark, folder, "ledger_entries"), _rules(spark, folder))


def category_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return C.category_taxonomy(read_table(spark, folder, "keyword_rules"), read_table(spark, folder, "ledger_entries"))


def rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return RR.rule_conflicts(read_table(spark, folder, "ledger_entries"), _rules(spark, folder))


def suggest_rules(spark: SparkSession, folder: str, least_entries: int = RR.LEAST_ENTRIES, least_agreement: float = RR.LEAST_AGREEMENT) -> DataFrame:
    return RR.suggest_rules(read_table(spark, folder, "ledger_entries"), _rules(spark, folder), least_entries, least_agreement)


def backtest_categorizer(spark: SparkSession, folder: str) -> DataFrame:
    ledger = read_table(spark, folder, "ledger_entries")
    return RR.backtest_categorizer(ledger, R.scan_labeled_history(ledger), _rules(spark, folder))
