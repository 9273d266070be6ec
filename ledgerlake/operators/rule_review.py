"""Judging the categorizer on the ledger's own labels: rules that contradict
people, new rules worth adding, and the accuracy that memory and rules would
have had month by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from . import categorize as C

LABELS = ("category", "sub_category", "spend_type")
#: A suggested keyword covers at least this many entries, this share of which have the same labels.
LEAST_ENTRIES, LEAST_AGREEMENT = 10, 0.8


def _same_text(a: Column, b: Column) -> Column:
    """Equal but for case and white space at the ends; NULL equals nothing."""
    return F.coalesce(F.lower(T.strip_ws(a)) == F.lower(T.strip_ws(b)), F.lit(False))


def _labeled(ledger: DataFrame) -> DataFrame:
    for c in LABELS:
        ledger = ledger.where(~T.is_blank(c))
    return ledger


def rule_conflicts(ledger: DataFrame, rules: C.RuleSet) -> DataFrame:
    """One row per rule and triple of ledger labels that differ from the rule's own.

    Entries without a winning rule or without all three labels don't count.
    """
    won = rules.with_winner(C.with_clean_texts(_labeled(ledger), "entry_text", "vpa"), "text_combined").where("_rule is not null")
    rule = F.col("_rule")
    ruled = dict(zip(LABELS, C.match_columns(rule, F.col("amount"), apply_overrides=True)[1:4], strict=True))
    agrees = F.lit(True)
    for label, value in ruled.items():
        agrees = agrees & _same_text(F.col(label), value)
    groups = (
        won.select(rule["rule_order"].cast("int").alias("rule_order"), rule["keyword"].alias("keyword"), agrees.alias("agrees"), "amount", "entry_date",
                   *(F.lower(T.strip_ws(c)).alias(c) for c in LABELS))
        .groupBy("rule_order", "keyword", *LABELS, "agrees").agg(
            F.count(F.lit(1)).alias("entries"), F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
            F.min("entry_date").alias("first_date"), F.max("entry_date").alias("last_date"))
    )
    # There are only as many groups as a rule has kinds of labels.
    own = Window.partitionBy("rule_order", "keyword")
    return (
        groups.withColumn("rule_entries", F.sum("entries").over(own))
        .withColumn("agreeing", F.sum(F.when(F.col("agrees"), F.col("entries")).otherwise(0)).over(own))
        .where("not agrees").drop("agrees")
    )


def covered_texts(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """All pairs of an ``entry_clean`` and a ``keyword`` (one word) that it contains, inside words too.

    The distinct words of the texts are cut into pieces as long as some keyword, and the pieces joined with the
    keywords, so no text is compared with a keyword that it lacks.
    """
    lengths = [r[0] for r in keywords.select(F.length("keyword")).distinct().collect()]
    if not lengths:
        return texts.select("entry_clean", F.lit(None).cast("string").alias("keyword")).limit(0)
    words = texts.select("entry_clean").distinct().select("entry_clean", F.explode(F.array_distinct(F.split("entry_clean", " "))).alias("word"))
    word = F.col("word")
    size = F.explode(F.array(*map(F.lit, sorted(lengths)))).alias("size")
    pieces = words.select("word").distinct().select("word", size).where(F.length(word) >= F.col("size"))
    at = F.sequence(F.lit(1), F.length(word) - F.col("size") + 1)
    pieces = pieces.select("word", F.explode(F.transform(at, lambda i: F.substring(word, i, F.col("size")))).alias("keyword"))
    return words.join(pieces.join(keywords, "keyword").distinct(), "word").select("entry_clean", "keyword").distinct()


def suggest_rules(ledger: DataFrame, rules: C.RuleSet, least_entries: int = LEAST_ENTRIES, least_agreement: float = LEAST_AGREEMENT) -> DataFrame:
    """Keywords for new rules, from labeled entries that no rule matches.

    Every merchant key of those entries is a candidate and judged alone.  Its labels are the most frequent triple among the entries that contain it.
    """
    pool = _labeled(C.rule_failures(ledger, rules)).select("entry_clean", "merchant_key", *(T.title_case(T.strip_ws(c)).alias(c) for c in LABELS))
    counts = pool.groupBy("entry_clean", "merchant_key", *LABELS).agg(F.count(F.lit(1)).alias("n"))
    keywords = counts.where("merchant_key != 'unknown'").select(F.col("merchant_key").alias("keyword")).distinct()
    triples = counts.join(covered_texts(counts, keywords), "entry_clean").groupBy("keyword", *LABELS).agg(F.sum("n").alias("n"))
    best = triples.groupBy("keyword").agg(F.min(F.struct((-F.col("n")).alias("n"), *LABELS)).alias("best"), F.sum("n").alias("entries"))
    agreeing = -F.col("best.n")
    found = best.select("keyword", *(f"best.{c}" for c in LABELS), "entries", agreeing.alias("agreeing"), (agreeing / F.col("entries")).alias("confidence"))
    return found.where((F.col("entries") >= least_entries) & (F.col("confidence") >= least_agreement))


def backtest_categorizer(ledger: DataFrame, labeled: DataFrame, rules: C.RuleSet) -> DataFrame:
    """Accuracy per calendar month and source (NULL for all rows) had each month been categorized from earlier entries only.

    ``labeled`` are the ledger's trainable rows as ``scan_labeled_history`` gives them.  The memory of a month is the latest
    labels of each merchant key among earlier entries: a running maximum over one row for each key and month.
    """
    month = lambda c: F.trunc(c, "month").alias("month")
    seen = F.struct(
        F.col("created_at").isNotNull().alias("has_time"), F.coalesce("created_at", F.lit(0).cast("timestamp")).alias("t"), F.col("id").alias("i"),
        *(F.col(c) for c in LABELS),
    )
    keyed = ledger.select("ledger_id", T.merchant_key(T.clean_text("entry_text")).alias("merchant"), month("entry_date"), seen.alias("seen"))
    earlier = Window.partitionBy("ledger_id", "merchant").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    memory = (
        keyed.groupBy("ledger_id", "merchant", "month").agg(F.max("seen").alias("seen"))
        .select("ledger_id", "merchant", "month", F.max("seen").over(earlier).alias("known"))
    )
    for c in ("final_category", "final_subcategory", "final_type"):
        labeled = labeled.where(F.col(c) != "")
    scored = C.categorize(labeled, rules, raw_col="entry_raw", keep=("ledger_id", month("date"), "final_category", "final_subcategory", "final_type"))
    finals = [F.col(c) for c in ("final_category", "final_subcategory", "final_type")]

    def correct(*predicted: str) -> Column:
        out = F.lit(True)
        for final, name in zip(finals, predicted, strict=True):
            out = out & _same_text(final, F.col(name))
        return out

    by_rule = correct("pred_category", "pred_subcategory", "pred_type")
    known = F.col("known").isNotNull()
    judged = scored.join(memory, ["ledger_id", "merchant", "month"], "left").select(
        "month", F.when(known, F.lit("memory")).otherwise(F.col("prediction_source")).alias("source"),
        F.when(known, correct(*(f"known.{c}" for c in LABELS))).otherwise(by_rule).cast("int").alias("ok"), by_rule.cast("int").alias("rule_ok"),
    )
    sums = judged.groupBy("month", "source").agg(F.count(F.lit(1)).alias("rows"), F.sum("ok").alias("ok"), F.sum("rule_ok").alias("rule_ok"))
    every = sums.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("rows", "ok", "rule_ok"))).withColumn("source", F.lit(None).cast("string"))
    return sums.unionByName(every).select("month", "source", "rows", (F.col("ok") / F.col("rows")).alias("accuracy"), (F.col("rule_ok") / F.col("rows")).alias("rules_accuracy"))
