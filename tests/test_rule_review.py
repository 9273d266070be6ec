"""Rule diagnostics against plain loops over the same rows."""

from collections import Counter, defaultdict

import pytest

from ledgerlake.operators import categorize as C
from ledgerlake.operators import rule_review as RR
from ledgerlake.plans import categorizing

LABELS = ("category", "sub_category", "spend_type")


def norm(text):
    return None if text is None else text.strip().lower()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return spark.read.parquet(f"{folder}/ledger_entries.parquet")


def test_conflicts(spark, folder, ledger):
    # The ledger's rows as transactions, so that each gets its winning rule.
    rules = C.RuleSet(spark.read.parquet(f"{folder}/keyword_rules.parquet"))
    ruled = {r.id: r for r in C.match_rules(ledger.withColumnRenamed("entry_text", "raw_entry"), rules, apply_overrides=True).collect()}
    found, won, agreeing = defaultdict(list), Counter(), Counter()
    for r in ledger.collect():
        rule, own = ruled[r.id], tuple(norm(r[c]) for c in LABELS)
        if rule.matched_keyword is None or not all(own):
            continue
        won[rule.matched_keyword] += 1
        if own == (norm(rule.category), norm(rule.subcategory), norm(rule.type)):
            agreeing[rule.matched_keyword] += 1
        else:
            found[rule.matched_keyword, *own].append(r)
    want = {k: (len(rs), sum(r.amount for r in rs), min(r.entry_date for r in rs), max(r.entry_date for r in rs), won[k[0]], agreeing[k[0]]) for k, rs in found.items()}
    got = categorizing.rule_conflicts(spark, folder).collect()
    assert {tuple(r)[1:5]: tuple(r)[5:] for r in got} == want and len(got) == len(want) and want


def test_suggestions(spark):
    # Made-up entries: "brew" also stands inside "homebrew"; "tiny" covers too few, "mixed" has no clear labels.
    texts = ["brew house"] * 7 + ["homebrew 12"] * 3 + ["tiny shop"] * 9 + ["mixed bag"] * 12 + ["neft x"] * 20
    labels = lambda i, t: (" food", "coffee", "expense") if "mixed" not in t or i % 2 else ("other", "coffee", "expense")
    rows = [(i, 1, t, None, *labels(i, t), None, None) for i, t in enumerate(texts)]
    ledger = spark.createDataFrame(rows, "id long, ledger_id long, entry_text string, merchant string, category string, sub_category string, spend_type string, amount decimal(12,2), entry_date date")
    rules = C.RuleSet(spark.createDataFrame([], "rule_order int, keyword string, category string, subcategory string, type string, confidence double"))
    got = [tuple(r) for r in RR.suggest_rules(ledger, rules).collect()]
    assert got == [("brew", "Food", "Coffee", "Expense", 10, 10, 1.0)]
    assert {r.keyword for r in RR.suggest_rules(ledger, rules, 3, 0.5).collect()} == {"brew", "homebrew", "tiny", "mixed"}
