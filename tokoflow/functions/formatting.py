"""Display formats used by reports and exports (rupiah, labels, dashes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rupiah(amount: Column) -> Column:
    """``Rp 1.234.568``: whole rupiah, half to even, '.' groups thousands.

    NULL (or a value that is not a number) shows as ``Rp 0``. The sign is
    kept (``Rp -1.000``).
    """
    value = F.coalesce(amount.try_cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    return F.concat(F.lit("Rp "), F.translate(F.format_number(value, 0), ",", "."))


def dash_if_blank(text: Column) -> Column:
    """The text itself, or '-' when it is NULL or empty."""
    return F.when(text.isNull() | (text == ""), F.lit("-")).otherwise(text)


def capitalize(text: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def payment_label(method: Column) -> Column:
    """Till labels: cash, card and qris by name; blanks as '-'; others capitalised."""
    return (F.when(method.isNull() | (method == ""), F.lit("-"))
            .when(method == "cash", F.lit("Tunai"))
            .when(method == "card", F.lit("Kartu"))
            .when(method == "qris", F.lit("QRIS"))
            .otherwise(capitalize(method)))


def grouped_number(value: Column, decimals: int, grouping: bool = True) -> Column:
    """Fixed decimals, half to even; with or without ',' thousands grouping."""
    text = F.format_number(value, decimals)
    return text if grouping else F.regexp_replace(text, ",", "")


def promotion_value_label(promotion_type: Column, value: Column) -> Column:
    """'7%' for a percentage (truncated to an integer), else rupiah."""
    return (F.when(promotion_type == "percentage_discount",
                   F.concat(value.cast("bigint").cast("string"), F.lit("%")))
            .otherwise(rupiah(value)))


def change_label(pct: Column) -> Column:
    """A percentage change as shown: '+12.34%' when up, '0%' when flat, '-5.00%' when down.

    Two decimals, rounded half to even on the double value.
    """
    text = F.regexp_replace(F.format_number(pct, 2), ",", "")
    return (F.when(pct > 0, F.concat(F.lit("+"), text, F.lit("%")))
            .when(pct == 0, F.lit("0%"))
            .otherwise(F.concat(text, F.lit("%"))))
