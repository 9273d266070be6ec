import json
import tempfile

from ledgerlake.operators import categorize as C
from ledgerlake.plans import ingesting
from ledgerlake.sources.rules import read_rule_file


def test_rule_file_keeps_order_and_matches_table(spark):
    # A made-up rule file; key order is the rule order.
    rules = {"zoom": {"category": "Travel", "subcategory": "Auto", "type": "expense", "confidence": 0.9},
             "Zoom Eats": {"category": "Food", "subcategory": "Delivery"},
             "cafe": {"category": "Food", "subcategory": "Dining", "type": "Expense", "confidence": 0.8}}
    path = tempfile.mkdtemp(prefix="rules-") + "/rules.json"
    with open(path, "w") as f:
        json.dump(rules, f, indent=2)
    got = [tuple(r) for r in read_rule_file(spark, path).orderBy("rule_order").collect()]
    assert got == [(0, "zoom", "Travel", "Auto", "expense", 0.9), (1, "Zoom Eats", "Food", "Delivery", None, None),
                   (2, "cafe", "Food", "Dining", "Expense", 0.8)]
    catalog = C.rule_catalog(read_rule_file(spark, path)).orderBy("rank").collect()
    assert [r.keyword for r in catalog] == ["Zoom Eats", "cafe", "zoom"]
    assert catalog[0].type == "Unknown" and catalog[0].confidence == 0.0


def test_run_report_lines(spark, sf_dir):
    lines = ingesting.run_report_lines(spark, sf_dir).collect()
    assert lines and all(r.line for r in lines)
    assert any("(+05:30)" in r.line for r in lines)
