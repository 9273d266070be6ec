"""Column expressions for text: cleaning, stripping and title case.

All are built-in Spark expressions, so they stay inside whole-stage codegen
(the array helpers run as interpreted higher-order functions, still on the
JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII file, group, record and unit separators.
_WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Lower-case, keep only a-z (anything else becomes a space), collapse
    runs of spaces and trim.  NULL gives ''."""
    lowered = F.lower(F.coalesce(col_of(c), F.lit("")))
    return F.trim(F.regexp_replace(lowered, r"[^a-z]+", " "))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def blank_to_null(c) -> Column:
    """Strip; an empty result becomes NULL."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def is_blank(c) -> Column:
    """True for NULL or a string of white space only."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def title_case(c) -> Column:
    """Python-style title case: the first letter of every run of letters is
    upper-cased and the rest lower-cased, so 'e-mail bills' gives
    'E-Mail Bills'.  (Spark's initcap only splits on white space.)"""
    runs = F.regexp_extract_all(F.lower(col_of(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda t: F.when(
            t.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
        ).otherwise(t),
    )
    return F.when(col_of(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def vpa_handle(vpa) -> Column:
    """The cleaned part of a payment address before its first '@'.

    '' when there is no '@', when that part is empty, or when it contains a
    digit; otherwise '.', '-' and '_' become spaces and the text is cleaned.
    """
    v = col_of(vpa)
    head = F.trim(F.substring_index(v, "@", 1))
    usable = v.isNotNull() & v.contains("@") & (head != "") & ~head.rlike("[0-9]")
    return F.when(usable, clean_text(F.regexp_replace(head, r"[._-]", " "))).otherwise(F.lit(""))


def combine_text(entry_clean, handle) -> Column:
    """entry_clean followed by the handle when there is one, trimmed."""
    e, h = col_of(entry_clean), col_of(handle)
    return F.trim(F.when(h != "", F.concat(e, F.lit(" "), h)).otherwise(e))


# Words that never serve as a merchant key: payment rails, generic banking
# terms and bank names.
MERCHANT_STOPWORDS = (
    "payment", "transfer", "upi", "neft", "rtgs", "imps", "ach", "pos", "dr", "dc",
    "txn", "intl", "billpay", "hdfc", "sbi", "icici", "axis", "kotak", "yes", "idfc",
    "pnb", "bob",
)


def merchant_key(entry_clean, stopwords=MERCHANT_STOPWORDS) -> Column:
    """First token of a cleaned text longer than one character and not a
    stopword, else 'unknown'.

    Cleaned texts hold only a-z and single spaces, so one regular
    expression finds that token: the leftmost run of two or more letters
    that does not spell a stopword on its own."""
    pattern = "(?<![a-z])(?!(?:" + "|".join(stopwords) + ")(?![a-z]))([a-z]{2,})"
    found = F.regexp_extract(col_of(entry_clean), pattern, 1)
    return F.when(found == "", F.lit("unknown")).otherwise(found)


def truthy(c) -> Column:
    """Text or boolean to boolean: true, 1 and yes (any case, trimmed) are
    true; anything else is false."""
    s = F.lower(F.trim(col_of(c).cast("string")))
    return F.coalesce(s.isin("true", "1", "yes"), F.lit(False))
