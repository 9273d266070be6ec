"""Categorization: cleaned texts, merchant keys, keyword rules, merchant
memory and the memory -> rule -> model -> Unknown cascade.

Keyword rules are matched by a join on short substrings of the distinct
texts, so the work follows the texts and the pairs that share a substring,
not the number of rules times the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import shared_dir
from .ordinal import ordinal_within

MEMORY_CONFIDENCE = 0.95
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Override:
    """Replace the subcategory when ``keyword`` wins and amount > ``amount_above``."""

    keyword: str
    amount_above: Decimal
    subcategory: str


# The one built-in amount override: a ride-hailing keyword above 150.00 is a cab ride.
DEFAULT_OVERRIDES = (Override("zipride", Decimal("150.00"), "Cab"),)


# ---------------------------------------------------------------------------
# Cleaned texts and merchant keys
# ---------------------------------------------------------------------------


def with_clean_texts(df: DataFrame, raw_col: str, vpa_col: str | None) -> DataFrame:
    """Add entry_clean, vpa_handle and text_combined."""
    handle = T.vpa_handle(vpa_col) if vpa_col else F.lit("")
    return (
        df.withColumn("entry_clean", T.clean_text(raw_col))
        .withColumn("vpa_handle", handle)
        .withColumn("text_combined", T.combine_text("entry_clean", "vpa_handle"))
    )


def normalize_descriptions(txns: DataFrame) -> DataFrame:
    return with_clean_texts(txns, "raw_entry", "vpa").select(
        "id", "ledger_id", "entry_clean", "vpa_handle", "text_combined"
    )


def extract_merchant_keys(ledger: DataFrame) -> DataFrame:
    return (
        ledger.withColumn("entry_clean", T.clean_text("entry_text"))
        .withColumn("merchant_key", T.merchant_key("entry_clean"))
        .select("id", "ledger_id", "entry_clean", "merchant_key")
    )


# ---------------------------------------------------------------------------
# Keyword rules
# ---------------------------------------------------------------------------


def rule_catalog(rules: DataFrame) -> DataFrame:
    """Rules with defaults filled, ranked by keyword in code-point order."""
    w = Window.orderBy(F.col("keyword").asc(), F.col("rule_order").asc())
    return rules.select(
        F.col("rule_order").cast("int").alias("rule_order"),
        "keyword",
        T.clean_text("keyword").alias("keyword_clean"),
        F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
        F.coalesce("subcategory", F.lit(UNKNOWN)).alias("subcategory"),
        F.coalesce("type", F.lit(UNKNOWN)).alias("type"),
        F.coalesce(F.col("confidence").cast("double"), F.lit(0.0)).alias("confidence"),
    ).withColumn("rank", F.row_number().over(w).cast("int"))


_RULE_FIELDS = ("ck", "keyword", "rule_order", "category", "subcategory", "type", "confidence", "ov_above", "ov_sub")


class RuleSet:
    """Keyword rules (and amount overrides) ready for matching.

    A rule can only match a text that contains the first characters of its
    keyword.  So every distinct text is cut into its short substrings, these are joined with the
    rules on equality, and ``contains`` decides on the pairs that are left.  The plan is the same for any number of rules.
    """

    SEED = 4

    def __init__(self, rules: DataFrame, overrides: Sequence[Override] = DEFAULT_OVERRIDES):
        self.rules = rules
        self.overrides = tuple(overrides)

    def prepared(self) -> DataFrame:
        """The rules with a keyword left after cleaning, defaults filled in, and their seed."""
        changed = self.rules.sparkSession.createDataFrame(
            [(o.keyword, o.amount_above, o.subcategory) for o in self.overrides],
            "ov_ck string, ov_above decimal(12,2), ov_sub string",
        )
        return (
            self.rules.withColumn("ck", T.clean_text("keyword"))
            .where(F.col("ck") != "")
            .join(changed, F.col("ck") == F.col("ov_ck"), "left")
            .select(
                "ck", "keyword", "rule_order",
                F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
                F.coalesce("subcategory", F.lit(UNKNOWN)).alias("subcategory"),
                F.coalesce(T.title_case("type"), F.lit(UNKNOWN)).alias("type"),
                F.coalesce(F.col("confidence").cast("double"), F.lit(0.0)).alias("confidence"),
                "ov_above", "ov_sub", F.substring("ck", 1, self.SEED).alias("_seed"),
            )
        )

    def with_winner(self, df: DataFrame, text_col: str, name: str = "_rule") -> DataFrame:
        """Add the struct of the winning rule for a cleaned text, NULL if none:
        the longest cleaned keyword, then the smallest rule order."""
        text = F.col("_text")

        def pieces(n: int) -> Column:
            starts = F.sequence(F.lit(1), F.length(text) - n + 1)
            return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, F.lit(n))))

        seeds = F.flatten(F.array_compact(F.array(*map(pieces, range(1, self.SEED + 1)))))
        best = (
            df.select(F.col(text_col).alias("_text")).distinct()
            .select("_text", F.explode(F.array_distinct(seeds)).alias("_seed"))
            .join(self.prepared(), "_seed").where(text.contains(F.col("ck")))
            .groupBy("_text").agg(
                F.min_by(F.struct(*_RULE_FIELDS), F.struct((-F.length("ck")).alias("l"), F.col("rule_order").alias("o"))).alias(name)
            )
        )
        return df.join(best, F.col(text_col) == text, "left").drop("_text")


def match_columns(rule: Column, amount: Column | None, apply_overrides: bool) -> list[Column]:
    """matched_keyword, category, subcategory, type, confidence (+ overridden)."""
    cols = [
        rule["keyword"].alias("matched_keyword"),
        rule["category"].alias("category"),
    ]
    if apply_overrides and amount is not None:
        hit = rule.isNotNull() & rule["ov_above"].isNotNull() & amount.isNotNull() & (amount > rule["ov_above"])
        cols.append(F.when(hit, rule["ov_sub"]).otherwise(rule["subcategory"]).alias("subcategory"))
    else:
        hit = F.lit(False)
        cols.append(rule["subcategory"].alias("subcategory"))
    cols += [rule["type"].alias("type"), rule["confidence"].alias("confidence")]
    if apply_overrides:
        cols.append(F.coalesce(hit, F.lit(False)).alias("overridden"))
    return cols


def match_rules(txns: DataFrame, rules: RuleSet, apply_overrides: bool = False) -> DataFrame:
    """Winning keyword rule per transaction on its combined text."""
    df = with_clean_texts(txns, "raw_entry", "vpa")
    df = rules.with_winner(df, "text_combined")
    return df.select("id", "ledger_id", *match_columns(F.col("_rule"), F.col("amount"), apply_overrides))


# ---------------------------------------------------------------------------
# Merchant memory
# ---------------------------------------------------------------------------


def build_memory(ledger: DataFrame) -> DataFrame:
    """Latest labels per (ledger, merchant key), by (created_at, id) with
    NULL created_at lowest."""
    keyed = ledger.withColumn("merchant_key", T.merchant_key(T.clean_text("entry_text"))).where(
        F.col("merchant_key") != ""
    )
    order = F.struct(
        F.col("created_at").isNotNull().alias("has_time"),
        F.coalesce("created_at", F.lit(0).cast("timestamp")).alias("t"),
        F.col("id").alias("i"),
    )
    latest = F.max_by(
        F.struct(
            F.col("category").alias("category"),
            F.col("sub_category").alias("subcategory"),
            F.col("spend_type").alias("type"),
            F.col("id").alias("source_entry_id"),
        ),
        order,
    )
    return keyed.groupBy("ledger_id", "merchant_key").agg(latest.alias("m")).select(
        "ledger_id", "merchant_key", "m.*"
    )


def memory_lookup(txns: DataFrame, memory: DataFrame) -> DataFrame:
    """Transactions whose merchant key (from raw_entry) is in memory."""
    keyed = txns.select(
        "id", "ledger_id", T.merchant_key(T.clean_text("raw_entry")).alias("merchant_key")
    )
    return keyed.join(memory, ["ledger_id", "merchant_key"]).select(
        "id", "ledger_id", "merchant_key", "category", "subcategory", "type",
        F.lit(MEMORY_CONFIDENCE).alias("confidence"), "source_entry_id",
    )


# ---------------------------------------------------------------------------
# The cascade
# ---------------------------------------------------------------------------

CATEGORIZE_COLUMNS = (
    "entry_clean", "merchant", "text_combined", "pred_category", "pred_subcategory",
    "pred_type", "prediction_source", "confidence",
)


def categorize(
    rows: DataFrame,
    rules: RuleSet,
    memory: DataFrame | None = None,
    model=None,
    raw_col: str = "raw_entry",
    vpa_col: str = "vpa",
    amount_col: str = "amount",
    keep: Sequence[str] = ("id", "ledger_id"),
) -> DataFrame:
    """Predict labels: memory first, then rules on the combined text, then
    the model (for the rows still open), else Unknown with confidence 0.

    ``memory`` is a frame from ``build_memory``; ``model`` is a fitted
    ``ml.LabelChainModel``.  Both are optional.
    """
    df = with_clean_texts(rows, raw_col, vpa_col).withColumn("merchant", T.merchant_key("entry_clean"))
    amount = F.col(amount_col)
    df = rules.with_winner(df, "text_combined")
    rule = F.col("_rule")
    ov_hit = rule["ov_above"].isNotNull() & amount.isNotNull() & (amount > rule["ov_above"])
    rule_pred = F.when(
        rule.isNotNull(),
        F.struct(
            rule["category"].alias("c"),
            F.when(ov_hit, rule["ov_sub"]).otherwise(rule["subcategory"]).alias("s"),
            rule["type"].alias("t"),
            F.lit("rule").alias("src"),
            rule["confidence"].alias("conf"),
        ),
    )
    if memory is not None:
        mem = memory.select(
            "ledger_id", F.col("merchant_key").alias("merchant"),
            F.struct(
                F.col("category").alias("c"), F.col("subcategory").alias("s"), F.col("type").alias("t"),
                F.lit("memory").alias("src"), F.lit(MEMORY_CONFIDENCE).alias("conf"),
            ).alias("_mem"),
        )
        df = df.join(mem, ["ledger_id", "merchant"], "left")
        pred = F.coalesce(F.col("_mem"), rule_pred)
    else:
        pred = rule_pred
    df = df.withColumn("_pred", pred)
    none_pred = F.struct(
        F.lit(UNKNOWN).alias("c"), F.lit(UNKNOWN).alias("s"), F.lit(UNKNOWN).alias("t"),
        F.lit("none").alias("src"), F.lit(0.0).alias("conf"),
    )
    if model is not None:
        # Materialize once: both branches below read it, and a filter on the
        # prediction would otherwise re-evaluate the rule match.
        shared_dir(df.sparkSession)
        df = df.checkpoint()
        decided = df.where(F.col("_pred").isNotNull())
        open_rows = model.predict(df.where(F.col("_pred").isNull()), text_col="text_combined", amount_col=amount_col)
        open_rows = open_rows.withColumn(
            "_pred",
            F.struct(
                F.col("ml_category").alias("c"), F.col("ml_subcategory").alias("s"),
                F.col("ml_type").alias("t"), F.lit("ml").alias("src"), F.col("ml_confidence").alias("conf"),
            ),
        ).drop("ml_category", "ml_subcategory", "ml_type", "ml_confidence")
        df = decided.unionByName(open_rows.select(*decided.columns))
    final = F.coalesce(F.col("_pred"), none_pred)
    return df.select(
        *keep,
        "entry_clean", "merchant", "text_combined",
        final["c"].alias("pred_category"),
        final["s"].alias("pred_subcategory"),
        final["t"].alias("pred_type"),
        final["src"].alias("prediction_source"),
        final["conf"].cast("double").alias("confidence"),
    )


# ---------------------------------------------------------------------------
# Rule diagnostics over the ledger
# ---------------------------------------------------------------------------


def _ledger_keys(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("entry_clean", T.clean_text("entry_text")).withColumn(
        "merchant_key", T.merchant_key("entry_clean")
    )


def unidentified_entries(ledger: DataFrame, rules: RuleSet) -> DataFrame:
    df = rules.with_winner(_ledger_keys(ledger), "entry_clean")
    reason = (
        F.when(F.col("merchant_key") == "unknown", F.lit("merchant_unknown"))
        .when(F.col("_rule").isNull(), F.lit("no_rule_match"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "id", "ledger_id", "entry_text", "entry_clean", "merchant_key", "amount", "entry_date", "reason"
    )


def rule_failures(ledger: DataFrame, rules: RuleSet) -> DataFrame:
    df = rules.with_winner(_ledger_keys(ledger), "entry_clean")
    return df.where(F.col("_rule").isNull()).select(
        "id", "ledger_id", "entry_text", "entry_clean", "merchant_key", "merchant", "category",
        "sub_category", "spend_type", "amount", "entry_date",
    )


def _first_text():
    return F.min_by("entry_text", F.struct("entry_date", "entry_text", "id"))


def unidentified_summary(ledger: DataFrame, rules: RuleSet) -> DataFrame:
    groups = unidentified_entries(ledger, rules).groupBy(
        "ledger_id", "merchant_key", "entry_clean", "reason"
    ).agg(
        F.count(F.lit(1)).alias("count"),
        _first_text().alias("example_text"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )
    ranked = ordinal_within(
        groups, ["ledger_id"],
        [F.col("count").desc(), F.col("merchant_key").asc(), F.col("entry_clean").asc(), F.col("reason").asc()],
        name="rank",
    )
    return ranked.select(
        "ledger_id", "merchant_key", "entry_clean", "reason", "count", "example_text", "total_amount", "rank"
    )


def rule_failure_summary(ledger: DataFrame, rules: RuleSet) -> DataFrame:
    keys = ["entry_clean", "merchant_key", "merchant", "category", "sub_category", "spend_type"]
    groups = rule_failures(ledger, rules).groupBy("ledger_id", *keys).agg(
        F.count(F.lit(1)).alias("count"),
        _first_text().alias("example_text"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.min("entry_date").alias("first_date"),
        F.max("entry_date").alias("last_date"),
    )
    order = [F.col("count").desc(), F.col("entry_clean").asc()] + [F.col(k).asc_nulls_first() for k in keys[1:]]
    ranked = ordinal_within(groups, ["ledger_id"], order, name="rank")
    return ranked.select(
        "ledger_id", *keys, "count", "example_text", "total_amount", "first_date", "last_date", "rank"
    )


DEFAULT_SPEND_TYPES = ("expense", "income", "investment", "transfer")


def category_taxonomy(rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Categories with their sorted subcategories (rules and ledger), plus
    one 'types' row listing the ledger's spend types."""
    from_rules = rules.where(F.col("category").isNotNull() & (F.col("category") != "")).select(
        "category", F.coalesce("subcategory", F.lit("")).alias("sub")
    )
    labelled = ledger.where(F.col("category").isNotNull() & (F.col("category") != ""))
    from_ledger = labelled.select("category", F.coalesce("sub_category", F.lit("")).alias("sub"))
    pairs = from_rules.unionByName(from_ledger).distinct()
    cats = pairs.groupBy("category").agg(
        F.array_sort(F.collect_set(F.when(F.col("sub") != "", F.col("sub")))).alias("items")
    ).select(F.lit("category").alias("kind"), "category", "items")
    found = (
        labelled.where(F.col("spend_type").isNotNull() & (F.col("spend_type") != ""))
        .select("spend_type").distinct()
        .agg(F.array_sort(F.collect_list("spend_type")).alias("found"))
    )
    default = F.array(*[F.lit(t) for t in DEFAULT_SPEND_TYPES])
    types = found.select(
        F.lit("types").alias("kind"),
        F.lit(None).cast("string").alias("category"),
        F.when(F.size("found") > 0, F.col("found")).otherwise(default).alias("items"),
    )
    return cats.unionByName(types)
