"""String expressions for roster repair, validation and standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.dates import col_, strip_ws

# Loose email shape checked from the start of the value: something without '@',
# '@', something without '@', '.', something without '@'. Trailing text passes.
EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]+"


def empty_to_null(c) -> Column:
    c = col_(c)
    return F.when(c != F.lit(""), c)


def email_is_valid(email) -> Column:
    """True when the email is present, non-empty and has the loose shape above."""
    e = col_(email)
    return F.coalesce(e.rlike(EMAIL_SHAPE) & (e != F.lit("")), F.lit(False))


def email_domain(email) -> Column:
    """Text after the first '@' up to the next '@' or the end, as written; NULL without '@'."""
    return F.get(F.split(col_(email), "@", -1), 1)


def last_domain(email) -> Column:
    """Text after the last '@'; NULL without '@'."""
    e = col_(email)
    return F.when(F.instr(e, "@") > 0, F.substring_index(e, "@", -1))


def standard_email(email) -> Column:
    return empty_to_null(F.lower(strip_ws(email)))


def standard_ein(ein) -> Column:
    """Nine digits, with or without a dash after the second, as ``NN-NNNNNNN``; other values NULL."""
    t = strip_ws(ein)
    pattern = r"^(\d{2})-?(\d{7})$"
    return F.when(t.rlike(pattern), F.regexp_replace(t, pattern, "$1-$2"))


def standard_title(title) -> Column:
    """Trimmed, inner white-space runs reduced to one space, NULL if empty; case kept."""
    return empty_to_null(F.regexp_replace(strip_ws(title), r"(?U)\s+", " "))


def normalize_name(name) -> Column:
    """Replace each run of characters other than letters, digits and '_' by one '_'."""
    return F.regexp_replace(col_(name), r"[^\p{L}\p{Nd}_]+", "_")
