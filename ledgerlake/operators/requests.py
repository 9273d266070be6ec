"""Reading the request log (``edit_requests``): one row per request, JSON
body fields as columns, and the field coercions the web forms apply.

Bodies are parsed with Spark's JSON functions; a NULL or invalid body
reads as an empty object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money
from ..functions.text import col_of, strip_ws


def requests(log: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Requests of the given actions; retried copies (same request_id)
    count once."""
    return log.where(F.col("action").isin(list(actions))).dropDuplicates(["request_id"])


def field(key: str, body: str = "body") -> Column:
    """A body field as text (numbers and booleans as their JSON text);
    NULL when missing, null or the body is not an object."""
    return F.get_json_object(F.col(body), f"$.{key}")


def has_key(key: str, body: str = "body") -> Column:
    keys = F.json_object_keys(F.col(body))
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def text_or(key: str, default: str, body: str = "body") -> Column:
    """(value or default).strip(): a missing, null or empty value gives the
    default; the result is stripped."""
    v = field(key, body)
    return strip_ws(F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v))


def optional_text(key: str, body: str = "body") -> Column:
    """Stripped text, NULL when missing or blank."""
    v = strip_ws(field(key, body))
    return F.when(v != "", v)


#: A plain decimal number, with an exponent if need be; no NaN, no type suffixes.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Amounts, ratios and divisors from here on don't fit their columns.
AMOUNT_LIMIT, RATIO_LIMIT, DIVISOR_LIMIT = 9_999_999_999.995, 99.99995, 2**31 - 1


def number(key: str, body: str = "body") -> Column:
    """The field as a double; NULL when missing or not a number."""
    v = field(key, body)
    return F.when(v.rlike(NUMBER), v.try_cast("double"))


def is_amount(key: str, body: str = "body") -> Column:
    """Whether the field is a number that an amount column can hold."""
    return F.coalesce(F.abs(number(key, body)) < AMOUNT_LIMIT, F.lit(False))


def has_fitting_divisor(body: str = "body") -> Column:
    """False for a divisor beyond the column's range."""
    return F.coalesce(F.abs(number("divide_by", body)) <= DIVISOR_LIMIT, F.lit(True))


def has_fitting_ratio(body: str = "body") -> Column:
    return F.coalesce(F.abs(number("share_ratio", body)) < RATIO_LIMIT, F.lit(True))


def has_fitting_numbers(body: str = "body") -> Column:
    """Whether every number that the request gives fits its column; others can't be applied."""
    amount = F.coalesce(F.abs(number("amount", body)) < AMOUNT_LIMIT, F.lit(True))
    return amount & has_fitting_divisor(body) & has_fitting_ratio(body)


def money_of(c) -> Column:
    """A double rounded half away from zero to cents; NULL beyond the column's range."""
    return F.round(col_of(c).try_cast("decimal(38,10)"), 2).try_cast(money.MONEY)


def shared_flag(key: str = "shared_expense", body: str = "body") -> Column:
    """First character of (value or 'N') stripped and upper-cased; may be ''."""
    return F.upper(F.substring(text_or(key, "N", body), 1, 1))


def cadence(key: str = "cadence", body: str = "body") -> Column:
    return text_or(key, "O", body)


def divisor(key: str = "divide_by", body: str = "body", at_least_one: bool = True) -> Column:
    """int(value or 1): a missing, null or zero divisor is 1; with
    ``at_least_one`` negatives become 1 too."""
    n = number(key, body)
    n = F.when(n.isNull() | (n == 0), F.lit(1.0)).otherwise(n)
    whole = F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n)).try_cast("int")
    return (F.greatest(F.lit(1), whole) if at_least_one else whole).cast("int")


def ratio(key: str = "share_ratio", body: str = "body") -> Column:
    """float(value or 1.0): a missing, null or zero ratio is 1."""
    r = number(key, body)
    return F.when(r.isNull() | (r == 0), F.lit(1.0)).otherwise(r).try_cast(money.RATIO)


def boolean(key: str, default: bool | None = None, body: str = "body") -> Column:
    """JSON true, or the strings true, 1 and yes in any case, are true;
    any other value is false; a missing key gives ``default``."""
    v = F.lower(strip_ws(field(key, body)))
    parsed = F.coalesce(v.isin("true", "1", "yes"), F.lit(False))
    if default is None:
        return F.when(has_key(key, body), parsed)
    return F.when(has_key(key, body), parsed).otherwise(F.lit(default))


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(key: str, body: str = "body") -> Column:
    """A YYYY-MM-DD date (stripped); NULL when missing, malformed or impossible."""
    v = strip_ws(field(key, body))
    return F.when(v.rlike(ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))


def json_entries(body: str = "body") -> Column:
    """A body that is an array of objects, or a single object, as an array
    of JSON object texts."""
    b = strip_ws(F.col(body))
    arr = F.from_json(b, "array<string>")
    return F.when(b.startswith("["), arr).when(b.startswith("{"), F.array(b))
