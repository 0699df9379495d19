"""Edits applied one after another, each judged on what earlier edits left.

Whether an edit is accepted depends on the table at its moment: whether its
row exists, and whether another row holds a value that must be unique. The
table at any moment follows from which earlier edits were accepted. So all
edits are judged at once under a guess of who was accepted, the guess is
replaced by the judgement, and this repeats until nothing changes. An edit is
settled as soon as all edits before it that matter to it are, so the result
is that of a one-by-one loop. One round costs a few shuffles, whatever the
number of edits; their number is that of edits that hinge on each other in a
row, usually a handful.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import violations
from ..session import materialize
from .windows import numbered, running_total

# Edits whose order is worked out together where many hold the same value.
BUCKET = 100_000


def _judged(edits: DataFrame, stored: DataFrame, key: str, fields: list[str], unique: dict[str, str],
            rules: list[tuple[str, Column]]) -> DataFrame:
    """Edits with ``reasons`` and ``passed``, the table at each moment following from ``accepted``."""
    row = F.struct((F.col("op") == "upsert").alias("present"), *fields)
    history = edits.unionByName(stored.select(key, *fields, F.lit(0).alias("at"), F.lit("upsert").alias("op"),
                                              F.lit(True).alias("accepted")), allowMissingColumns=True)
    earlier = Window.partitionBy(key).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    history = history.withColumn("before", F.last(F.when(F.col("accepted"), row), ignorenulls=True).over(earlier))
    history = materialize(history.withColumn("exists", F.coalesce(F.col("before.present"), F.lit(False))), "edit_history")

    # Every accepted edit gives up the values its row held and takes its own.
    judged = history.where("at > 0")
    for field, reason in unique.items():
        old, new, change = F.col(f"before.{field}"), F.col(field), F.col("accepted")
        gives_up = history.where(change & F.col("exists")).select(old.alias("value"), "at", F.lit(-1).alias("holders"))
        takes = history.where(change & (F.col("op") == "upsert")).select(new.alias("value"), "at", F.lit(1).alias("holders"))
        asks = judged.where(F.col("op") == "upsert").select(new.alias("value"), "at", F.lit(0).alias("holders"))
        events = gives_up.unionByName(takes).unionByName(asks).where("value is not null") \
            .withColumn("bucket", F.floor(F.col("at") / BUCKET))
        # At one moment the question comes before the changes.
        order = [F.col("at"), F.abs("holders"), F.col("holders")]
        held = running_total(events, ["value"], "bucket", order, F.col("holders"), "held") \
            .where("holders = 0").select("at", F.col("held").alias(f"held_{field}"))
        own = (F.col("exists") & old.eqNullSafe(new)).cast("int")
        judged = judged.join(held, "at", "left").withColumn(reason, F.col(f"held_{field}") > own).drop(f"held_{field}")

    taken = [(reason, F.col(reason)) for reason in unique.values()]
    return judged.withColumn("reasons", violations(rules + taken)).withColumn("passed", F.size("reasons") == 0)


def apply_in_order(edits: DataFrame, stored: DataFrame, key: str, fields: list[str], unique: dict[str, str],
                   rules: list[tuple[str, Column]], unknown: str, adds_rows: bool = True) -> DataFrame:
    """Judge ``edits`` one by one in order of ``changed_at``, then ``change_id``.

    ``rules`` name what makes an edit invalid whatever the table holds;
    ``unique`` maps each field that no two rows may share to the reason given
    if another row holds its value. A deletion of an absent row is refused as
    ``unknown``; so is an upsert unless it ``adds_rows``. Edits with an
    ``op`` other than ``upsert`` and ``delete`` are left out. Returns the edits
    with ``at`` (their order from 1), ``outcome`` and ``reasons``.
    """
    known = edits.where(F.col("op").isin("upsert", "delete"))
    needs_row = F.lit(True) if not adds_rows else F.col("op") == "delete"
    rules = [(unknown, needs_row & ~F.col("exists")), *rules]
    found = [*unique.values(), "before", "exists", "passed"]
    current = numbered(known, [F.col("changed_at"), F.col("change_id")], "at").withColumn("accepted", F.lit(True))
    while True:
        judged = materialize(_judged(current, stored, key, fields, unique, rules), "judged_edits")
        if judged.where("passed != accepted").isEmpty():
            return judged.withColumn("outcome", F.when(F.col("passed"), "applied").otherwise("rejected")) \
                .drop(*found, "accepted")
        current = judged.withColumn("accepted", F.col("passed")).drop(*found, "reasons")


def after_edits(stored: DataFrame, decided: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The table as the last applied edit leaves it; other columns of changed rows stay, those of new rows are null."""
    last = decided.where("outcome = 'applied'").groupBy(key) \
        .agg(F.max_by(F.struct("op", *fields), "at").alias("last"))
    merged = stored.withColumn("stored", F.lit(True)).join(last, key, "full_outer") \
        .where(F.col("last").isNull() | (F.col("last.op") == "upsert"))
    changed = F.col("last").isNotNull()
    return merged.select(*[F.when(changed, F.col(f"last.{name}")).otherwise(F.col(name)).alias(name)
                           if name in fields else F.col(name) for name in stored.columns])
