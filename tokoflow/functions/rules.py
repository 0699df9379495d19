"""Validation rules as column expressions.

A rule set is an ordered list of ``(name, broken)`` pairs; ``violations``
turns it into an array of the names of the broken rules, in rule order, so
that one pass over a table lists every problem of every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An e-mail address: exactly one '@', a non-empty local part, and a domain
# holding a '.' with at least one character on each side; no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# A colour: '#' and exactly 3 or 6 hexadecimal digits, either case.
COLOR_PATTERN = r"^#([0-9a-fA-F]{3}|[0-9a-fA-F]{6})\z"

# Product categories the catalogue form accepts.
PRODUCT_CATEGORIES = ("makanan", "minuman", "elektronik", "pakaian", "sembako", "lainnya")

# Promotion types the checkout knows how to price.
PROMOTION_TYPES = ("percentage_discount", "fixed_discount")

# Roles of application users.
USER_ROLES = ("cashier", "admin")


def is_blank(text: Column) -> Column:
    """NULL, or empty once surrounding spaces are trimmed."""
    return text.isNull() | (F.trim(text) == "")


def is_white(text: Column) -> Column:
    """NULL, or nothing but white space of any kind."""
    return text.isNull() | text.rlike(r"(?U)\A\s*\z")


def is_empty(text: Column) -> Column:
    """NULL or the empty string."""
    return text.isNull() | (text == "")


def well_formed_email(text: Column) -> Column:
    """True for a well-formed address; NULL input gives NULL."""
    return text.rlike(EMAIL_PATTERN)


def length_outside(text: Column, low: int, high: int) -> Column:
    """Length in characters outside ``low..high``; NULL counts as outside."""
    n = F.char_length(text)
    return text.isNull() | (n < low) | (n > high)


def violations(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in order; empty when none."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]))
