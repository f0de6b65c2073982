"""Column expressions for phone numbers, which are always stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_phone(phone: Column | str) -> Column:
    """Strip surrounding spaces, one leading '+' and leading zeros; null if the result is empty.

    Normalisation is lossy, so jobs must opt in and joins never apply it implicitly.
    """
    trimmed = F.trim(phone)
    without_plus = F.substr(trimmed, F.when(trimmed.startswith("+"), 2).otherwise(1))
    return F.nullif(F.ltrim(without_plus, F.lit("0")), F.lit(""))


def number_in(phone: str) -> Column:
    """Extract the first digit sequence and strip leading zeros; null if no digits remain.

    Accepts any phone number format, including SIP addresses.
    """
    return F.nullif(
        F.ltrim(F.regexp_substr(phone, F.lit("[0-9]+")), F.lit("0")), F.lit("")
    )


def is_digits(phone: str) -> Column:
    """Return whether the value is all ASCII digits; false for `anonymous` or a SIP address."""
    return F.col(phone).rlike(r"\A[0-9]+\z")


def is_non_empty(col_name: str) -> Column:
    """Return whether a string column is neither null nor empty. The result is never null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")
