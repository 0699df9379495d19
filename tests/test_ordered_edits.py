"""Edits applied in order equal a one-by-one loop, on random made-up edits and the given tables."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tokoflow.operators.maintenance import promotion_changes, segment_changes, user_changes
from tokoflow.sources.tables import SCHEMAS, Tables

EMAIL = re.compile(r"[^@\s]+@[^@\s]+\.[^@\s]+")
COLOR = re.compile(r"#([0-9a-fA-F]{3}|[0-9a-fA-F]{6})")
TYPES = ("percentage_discount", "fixed_discount")


def one_by_one(edits, rows, key, unique, broken, unknown, adds_rows=True):
    """Outcomes by change and the rows left; ``rows`` maps keys to dicts."""
    outcomes, rows = {}, dict(rows)
    for e in sorted((e for e in edits if e["op"] in ("upsert", "delete")), key=lambda e: (e["changed_at"], e["change_id"])):
        upsert = e["op"] == "upsert"
        reasons = [unknown] if e[key] not in rows and not (upsert and adds_rows) else []
        reasons += broken(e)
        if upsert:
            reasons += [reason for field, reason in unique.items() if e[field] is not None
                        and any(k != e[key] and row[field] == e[field] for k, row in rows.items())]
        outcomes[e["change_id"]] = reasons
        if not reasons and upsert:
            rows[e[key]] = {**rows.get(e[key], {}), **{f: v for f, v in e.items() if f not in ("change_id", "changed_at", "op")}}
        elif not reasons:
            del rows[e[key]]
    return outcomes, rows


def broken_promotion(known):
    def broken(e):
        value = e["promotion_value"]
        bad = value is None or value < 0 or e["promotion_type"] == TYPES[0] and value > 100
        return [] if e["op"] == "delete" else [n for n, b in (
            ("unknown_segment", e["segment_id"] not in known), ("type", e["promotion_type"] not in TYPES), ("value", bad)) if b]
    return broken


def broken_user(e):
    name, email = e["username"], e["email"]
    return [] if e["op"] == "delete" else [n for n, b in (
        ("username", not (name or "").strip() or not 4 <= len(name) <= 25), ("email", not EMAIL.fullmatch(email or "")),
        ("role", e["role"] not in ("cashier", "admin"))) if b]


def broken_segment(members):
    def broken(e):
        if e["op"] == "delete":
            return ["has_members"] if e["segment_id"] in members else []
        name = e["segment_name"]
        return [n for n, b in (("name", not (name or "").strip() or not 3 <= len(name) <= 50),
                               ("color", not COLOR.fullmatch(e["color"] or ""))) if b]
    return broken


def dicts(df):
    return [row.asDict() for row in df.collect()]


def compare(found, table, key, outcomes, rows):
    assert {r.change_id: list(r.reasons) for r in found["outcomes"].collect()} == outcomes
    assert all((r.outcome == "applied") == (not r.reasons) for r in found["outcomes"].collect())
    left = {row[key]: row for row in dicts(found[table])}
    assert left == {k: {c: row.get(c) for c in found[table].columns} for k, row in rows.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_promotion_edits(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    edits = [(i, start + dt.timedelta(hours=rng.randrange(60)), rng.choice(["upsert"] * 3 + ["delete", "DELETE"]),
              rng.randrange(8), rng.choice([1, 2, 3, 4, 5, None, 9]), rng.choice([*TYPES, TYPES[1], "other"]), None, "made up")
             for i in range(150)]
    edits = spark.createDataFrame(edits, SCHEMAS["promotion_edits"]).selectExpr(
        "* except (promotion_value)", "cast(change_id % 110 as decimal(10,2)) promotion_value")
    promotions = spark.createDataFrame([(1, 1, "other", None, "a"), (2, 1, "other", None, "b"), (3, 2, "x", None, "c")],
                                       SCHEMAS["promotions"])
    segments = spark.createDataFrame([(i, f"s{i}", None, None, None) for i in range(1, 6)], SCHEMAS["customer_segments"])
    found = promotion_changes(edits, promotions, segments)
    compare(found, "promotions", "promotion_id", *one_by_one(
        dicts(edits), {r["promotion_id"]: r for r in dicts(promotions)}, "promotion_id",
        {"segment_id": "segment_taken"}, broken_promotion(range(1, 6)), "unknown_promotion"))


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_given_edits(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    segments = {r["segment_id"]: r for r in dicts(t.customer_segments)}
    compare(promotion_changes(t.promotion_edits, t.promotions, t.customer_segments), "promotions", "promotion_id", *one_by_one(
        dicts(t.promotion_edits), {r["promotion_id"]: r for r in dicts(t.promotions)}, "promotion_id",
        {"segment_id": "segment_taken"}, broken_promotion(segments), "unknown_promotion"))

    users = user_changes(t.user_edits, t.app_users, t.pos_transactions)
    outcomes, rows = one_by_one(dicts(t.user_edits), {r["user_id"]: r for r in dicts(t.app_users)}, "user_id",
                                {"username": "username_taken", "email": "email_taken"}, broken_user, "unknown_user")
    compare(users, "app_users", "user_id", outcomes, rows)
    deleted = {e["user_id"] for e in dicts(t.user_edits) if e["op"] == "delete" and outcomes[e["change_id"]] == []}
    sales = {(r.transaction_id, r.user_id) for r in t.pos_transactions.select("transaction_id", "user_id").collect()}
    assert sum(r.sales_cleared for r in users["outcomes"].collect()) == sum(user in deleted for _, user in sales)
    after = {(r.transaction_id, r.user_id) for r in users["pos_transactions"].collect()}
    assert after == {(sale, None if user in deleted else user) for sale, user in sales}

    # Few stored segments are without members, so some lose theirs for the test.
    memberships = t.segment_memberships.where("segment_id % 2 = 0")
    found = segment_changes(t.segment_edits, t.customer_segments, memberships, t.promotions)
    outcomes, rows = one_by_one(dicts(t.segment_edits), segments, "segment_id", {"segment_name": "name_taken"},
                                broken_segment({r.segment_id for r in memberships.distinct().collect()}), "unknown_segment",
                                adds_rows=False)
    compare(found, "customer_segments", "segment_id", outcomes, rows)
    gone = set(segments) - set(rows)
    promotions = dicts(t.promotions)
    assert sorted(r["promotion_id"] for r in dicts(found["promotions"])) == \
        sorted(r["promotion_id"] for r in promotions if r["segment_id"] not in gone)
    assert sum(r.promotions_removed for r in found["outcomes"].collect()) == sum(r["segment_id"] in gone for r in promotions)
