"""Uploaded files as rows (``sheet_rows``): statement files with varied
headers, and legacy expense workbooks checked for import.

Header layouts are resolved per file with one small aggregation; data rows
then pick their cells by position with a broadcast-free equi-join on the
file.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money
from ..functions.text import col_of, strip_ws

# Accepted statement headers (stripped, lower-cased) for each output column.
HEADER_ALIASES = {
    "date": ("date", "transaction date"),
    "entry_raw": ("entry", "entry text", "entry_text", "description"),
    "amount": ("amount",),
    "final_category": ("category",),
    "final_subcategory": ("expense", "sub_category", "sub category"),
    "final_type": ("type", "spend_type", "spend type"),
    "db_merchant": ("merchant", "db_merchant", "db merchant"),
    "vpa": ("vpa",),
    "upi_ref": ("upi_ref", "upi ref"),
    "created_at": ("created_at", "created at"),
    "id": ("id",),
}
REQUIRED = ("date", "entry_raw", "amount")
STATEMENT_MARK = "/statement_"
STATEMENT_SHEETS = ("Statement",)
LEGACY_MARK = "/expenses_"
LEGACY_SHEET = "Sheet1"
LEGACY_CELLS = ("date", "entry", "expense", "category", "type", "amount")


def _sheet_key() -> Column:
    return F.coalesce(F.col("sheet"), F.lit(""))


def two_digit_year_date(text) -> Column:
    """d/M/yy (one- or two-digit day and month); 00-68 are 20yy and 69-99
    19yy.  NULL if malformed or impossible."""
    t = col_of(text)
    m = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    yy = F.regexp_extract(t, m, 3).cast("int")
    year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
    iso = F.format_string("%04d-%02d-%02d", year, F.regexp_extract(t, m, 2).cast("int"),
                          F.regexp_extract(t, m, 1).cast("int"))
    return F.when(t.rlike(m), F.try_to_date(iso, "yyyy-MM-dd"))


def four_digit_year_date(text) -> Column:
    t = col_of(text)
    m = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    iso = F.format_string("%04d-%02d-%02d", F.regexp_extract(t, m, 3).cast("int"),
                          F.regexp_extract(t, m, 2).cast("int"), F.regexp_extract(t, m, 1).cast("int"))
    return F.when(t.rlike(m), F.try_to_date(iso, "yyyy-MM-dd"))


PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def statement_layouts(rows: DataFrame) -> DataFrame:
    """Per statement file and sheet: the cell position of each output
    column (first matching header) and the required columns it lacks."""
    headers = rows.where(F.col("row_no") == 1).select(
        "file_name", _sheet_key().alias("_sheet"), F.posexplode("cells").alias("pos", "h")
    ).withColumn("h", F.lower(strip_ws("h")))
    mapping = None
    for out, names in HEADER_ALIASES.items():
        cond = F.col("h").isin(*names)
        mapping = F.when(cond, F.lit(out)) if mapping is None else mapping.when(cond, F.lit(out))
    named = headers.withColumn("out", mapping).where(F.col("out").isNotNull())
    layout = named.groupBy("file_name", "_sheet").agg(
        *[F.min(F.when(F.col("out") == out, F.col("pos"))).alias(f"p_{out}") for out in HEADER_ALIASES]
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"p_{r}").isNull(), F.lit(r)) for r in REQUIRED]), lambda x: x.isNotNull()
    )
    return layout.withColumn("missing", missing)


def _statement_rows(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.where(
        F.col("file_name").contains(STATEMENT_MARK)
        & (F.col("sheet").isNull() | F.col("sheet").isin(*STATEMENT_SHEETS))
    ).dropDuplicates(["file_name", "row_no", "sheet"])


def statement_report(sheet_rows: DataFrame) -> DataFrame:
    """For every statement file: the required columns it lacks, and how many
    of its rows have no usable date or amount (NULL for a rejected file)."""
    files = sheet_rows.where(F.col("file_name").contains(STATEMENT_MARK)).select("file_name").distinct()
    rows = _statement_rows(sheet_rows)
    missing = statement_layouts(rows).groupBy("file_name").agg(F.min_by("missing", F.size("missing")).alias("missing"))
    data = rows.where(F.col("row_no") >= 2).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    bad = read_statements(sheet_rows).groupBy("file_name").agg(
        F.count_if(F.col("date").isNull()).alias("bad_dates"), F.count_if(F.col("amount").isNull()).alias("bad_amounts")
    )
    lacking = F.coalesce("missing", F.array(*map(F.lit, REQUIRED)))
    accepted = lambda c: F.when(F.size(lacking) == 0, F.coalesce(c, F.lit(0)))
    return files.join(missing, "file_name", "left").join(data, "file_name", "left").join(bad, "file_name", "left").select(
        "file_name", (F.size(lacking) > 0).alias("rejected"), lacking.alias("missing"), F.coalesce("rows", F.lit(0)).alias("rows"),
        accepted("bad_dates").alias("bad_dates"), accepted("bad_amounts").alias("bad_amounts"),
    )


def read_statements(sheet_rows: DataFrame) -> DataFrame:
    """Entries of the files whose header has a date, an entry text and an amount."""
    rows = _statement_rows(sheet_rows)
    layouts = statement_layouts(rows)
    good = layouts.where(F.size("missing") == 0)
    data = rows.where(F.col("row_no") >= 2).withColumn("_sheet", _sheet_key()).join(good, ["file_name", "_sheet"])

    def cell(out):
        pos = F.col(f"p_{out}")
        return F.when(pos.isNotNull(), strip_ws(F.coalesce(F.get(F.col("cells"), pos), F.lit(""))))

    date_text = cell("date")
    amount_text = cell("amount")
    id_text = cell("id")
    created = cell("created_at")
    return data.select(
        "file_name", "row_no", "ledger_id",
        F.coalesce(two_digit_year_date(date_text), four_digit_year_date(date_text)).alias("date"),
        cell("entry_raw").alias("entry_raw"),
        F.when(amount_text.rlike(PLAIN_NUMBER), amount_text.try_cast(money.MONEY)).alias("amount"),
        cell("final_category").alias("final_category"),
        cell("final_subcategory").alias("final_subcategory"),
        cell("final_type").alias("final_type"),
        cell("db_merchant").alias("db_merchant"),
        cell("vpa").alias("vpa"),
        cell("upi_ref").alias("upi_ref"),
        F.when(id_text.rlike(r"^[+-]?[0-9]+$"), id_text.try_cast("bigint")).alias("id"),
        F.when(created.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"), F.try_to_timestamp(created)).alias("created_at"),
    )


def import_legacy_history(sheet_rows: DataFrame) -> DataFrame:
    """Check legacy workbook rows: outcome (missing, bad_date, bad_amount,
    duplicate or inserted), the shifted-column flag and the parsed values.
    The first of repeated rows (same ledger, date, text and amount) in
    (file_name, row_no) order is inserted; the rest are duplicates."""
    rows = sheet_rows.where(
        F.col("file_name").contains(LEGACY_MARK) & (F.col("sheet") == LEGACY_SHEET) & (F.col("row_no") >= 2)
    ).dropDuplicates(["file_name", "row_no", "sheet"])
    cells = {name: strip_ws(F.coalesce(F.get(F.col("cells"), i), F.lit(""))) for i, name in enumerate(LEGACY_CELLS)}
    raw_amount = F.regexp_replace(cells["amount"], ",", "")
    number = raw_amount.try_cast(money.MONEY)
    day = two_digit_year_date(cells["date"])
    outcome = (
        F.when((cells["date"] == "") | (cells["amount"] == ""), F.lit("missing"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(number.isNull(), F.lit("bad_amount"))
    )

    def text(c):
        return F.when(cells[c] != "", cells[c])

    checked = rows.select(
        "file_name", "row_no", "ledger_id", outcome.alias("outcome"),
        (cells["category"] == cells["date"]).alias("flagged"),
        F.when(outcome.isNull(), day).alias("entry_date"),
        text("entry").alias("entry_text"), text("expense").alias("sub_category"),
        text("category").alias("category"), text("type").alias("spend_type"),
        F.when(outcome.isNull(), number).alias("amount"),
    )
    key = ["ledger_id", "entry_date", "_text", "amount"]
    candidates = checked.where(F.col("outcome").isNull()).withColumn("_text", F.coalesce("entry_text", F.lit("")))
    first = candidates.groupBy(*key).agg(F.min(F.struct("file_name", "row_no")).alias("_first"))
    judged = candidates.join(first, key).withColumn(
        "outcome",
        F.when(F.struct("file_name", "row_no") == F.col("_first"), F.lit("inserted")).otherwise(F.lit("duplicate")),
    ).drop("_text", "_first")
    cols = ["file_name", "row_no", "ledger_id", "outcome", "flagged", "entry_date", "entry_text", "sub_category",
            "category", "spend_type", "amount"]
    return checked.where(F.col("outcome").isNotNull()).select(*cols).unionByName(judged.select(*cols))


def import_counts(checked: DataFrame) -> DataFrame:
    """Rows per outcome, and flagged rows, per ledger."""
    return checked.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o)
          for o in ("inserted", "duplicate", "missing", "bad_date", "bad_amount")],
        F.count(F.when(F.col("flagged"), 1)).alias("flagged"),
    )


def legacy_ledger_rows(checked: DataFrame) -> DataFrame:
    """Inserted legacy rows as ledger rows with the single-row insert's
    defaults (ids left to the caller)."""
    return checked.where(F.col("outcome") == "inserted").select(
        "file_name", "row_no", "ledger_id", "entry_date", "entry_text", "category", "sub_category", "spend_type",
        "amount", F.lit(None).cast("string").alias("merchant"), F.lit(None).cast("string").alias("vpa"),
        F.lit(None).cast("string").alias("upi_ref"), F.lit(None).cast("string").alias("time_period"),
        F.lit("O").alias("cadence"), F.lit(1).cast("int").alias("divide_by"),
        F.lit(None).cast(money.MONEY).alias("monthly_amount"), F.lit("N").alias("shared_expense"),
        F.lit(None).cast(money.RATIO).alias("share_ratio"), F.lit(None).cast(money.MONEY).alias("final_amount"),
        F.lit(False).alias("exclude_from_training"),
    )
