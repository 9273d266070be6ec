from decimal import Decimal

from ledgerlake.functions import text as T
from ledgerlake.operators import categorize as C

RULES_DDL = "rule_order INT, keyword STRING, category STRING, subcategory STRING, type STRING, confidence DOUBLE"
TXN_DDL = "id BIGINT, ledger_id BIGINT, raw_entry STRING, vpa STRING, amount DECIMAL(12,2)"


def _rules(spark):
    rows = [
        (0, "zoom", "Travel", "Auto", "expense", 0.9),
        (1, "zoom eats", "Food", "Delivery", "Expense", 0.9),
        (2, "cafe", "Food", "Dining", None, None),
        (3, "123", "Misc", "Other", "Expense", 0.9),
    ]
    return C.RuleSet(spark.createDataFrame(rows, RULES_DDL), overrides=[C.Override("zoom", Decimal("150"), "Cab")])


def test_rule_tie_breaks_thresholds_and_empty_keywords(spark):
    txns = spark.createDataFrame(
        [
            (1, 1, "ZOOM EATS order", None, Decimal("400")),
            (2, 1, "zoom trip", None, Decimal("150")),
            (3, 1, "zoom trip", None, Decimal("150.01")),
            (4, 1, "zoom trip", None, None),
            (5, 1, "cafe zoom", None, Decimal("10")),
            (6, 1, "cafeteria", None, Decimal("10")),
            (7, 1, "shop 123", None, Decimal("10")),
            (8, 1, None, "cafe.hub@pay", Decimal("10")),
        ],
        TXN_DDL,
    )
    out = {r.id: r for r in C.match_rules(txns, _rules(spark), apply_overrides=True).collect()}
    assert (out[1].matched_keyword, out[1].subcategory, out[1].overridden) == ("zoom eats", "Delivery", False)
    assert (out[2].subcategory, out[2].overridden) == ("Auto", False)
    assert (out[3].subcategory, out[3].overridden) == ("Cab", True)
    assert (out[4].subcategory, out[4].overridden) == ("Auto", False)
    assert out[5].matched_keyword == "zoom"
    assert (out[6].matched_keyword, out[6].subcategory) == ("cafe", "Dining")
    assert out[6].type == "Unknown" and out[6].confidence == 0.0
    assert out[7].matched_keyword is None and out[7].overridden is False
    assert out[8].matched_keyword == "cafe"
    assert out[1].type == "Expense" and out[2].type == "Expense"


def test_cascade_memory_first_then_rule_then_none(spark):
    txns = spark.createDataFrame(
        [(1, 1, "corner store", None, Decimal("5")), (2, 1, "zoom trip", None, Decimal("5")),
         (3, 1, "nothing here", None, Decimal("5")), (4, 2, "corner store", None, Decimal("5"))],
        TXN_DDL,
    )
    memory = spark.createDataFrame(
        [(1, "corner", "Food", "Groceries", "Expense", 9)],
        "ledger_id BIGINT, merchant_key STRING, category STRING, subcategory STRING, type STRING, source_entry_id BIGINT",
    )
    out = {r.id: r for r in C.categorize(txns, _rules(spark), memory=memory).collect()}
    assert (out[1].prediction_source, out[1].pred_category, out[1].confidence) == ("memory", "Food", 0.95)
    assert (out[2].prediction_source, out[2].pred_category) == ("rule", "Travel")
    assert (out[3].prediction_source, out[3].pred_type, out[3].confidence) == ("none", "Unknown", 0.0)
    assert out[4].prediction_source == "none"


def test_text_examples(spark):
    df = spark.createDataFrame(
        [("POS 4411 Corner-Store!", "tea_room.city@pay"), (None, "shop77@pay"), ("upi x corner store", "@pay"),
         ("neft payment", "nobody"), ("e-mail bills", None)],
        "t STRING, v STRING",
    )
    rows = df.select(
        T.clean_text("t").alias("c"), T.vpa_handle("v").alias("h"),
        T.merchant_key(T.clean_text("t")).alias("k"), T.title_case("t").alias("tt"),
    ).collect()
    assert [r.c for r in rows] == ["pos corner store", "", "upi x corner store", "neft payment", "e mail bills"]
    assert [r.h for r in rows] == ["tea room city", "", "", "", ""]
    assert [r.k for r in rows][2:4] == ["corner", "unknown"]
    assert rows[4].tt == "E-Mail Bills" and rows[0].tt == "Pos 4411 Corner-Store!"


def test_latest_memory_entry_wins(spark):
    import datetime as dt

    ledger = spark.createDataFrame(
        [(1, 1, "Corner Store", "Food", "A", "Expense", dt.datetime(2026, 1, 1)),
         (2, 1, "corner shop", "Food", "B", "Expense", dt.datetime(2026, 2, 1)),
         (3, 1, "corner", "Food", "C", "Expense", None)],
        "id BIGINT, ledger_id BIGINT, entry_text STRING, category STRING, sub_category STRING, spend_type STRING, created_at TIMESTAMP",
    )
    mem = C.build_memory(ledger).collect()
    assert [(r.merchant_key, r.subcategory, r.source_entry_id) for r in mem] == [("corner", "B", 2)]


def test_five_thousand_rules(spark):
    """More rules than any configuration has: the winner and the diagnostics stay right."""
    letters = "abcdefghijklmnopqrst"
    word = lambda i: "".join(letters[i // 20**k % 20] for k in range(4))
    rules = C.RuleSet(spark.createDataFrame(
        [(i, word(i) + "z", "Cat", None, "expense", 0.5) for i in range(5001)] + [(6000, "U", "Short", None, None, None)],
        "rule_order int, keyword string, category string, subcategory string, type string, confidence double",
    ))
    texts = spark.createDataFrame([(1, f"x {word(77)}z"), (2, f"{word(5000)}z u"), (3, "u"), (4, "y"), (5, "")], "id int, t string")
    got = {r.id: r._rule and r._rule.keyword for r in rules.with_winner(texts, "t").collect()}
    assert got == {1: word(77) + "z", 2: word(5000) + "z", 3: "U", 4: None, 5: None}
