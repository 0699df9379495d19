"""Checkout of a table of carts: validate, admit by stock, price, discount, settle.

A cart is one checkout request: a customer, a list of (product, quantity)
lines, a payment method and notes. Carts resent by the till are exact
copies (same ``cart_id``) and count once. Lines of the same product within
a cart are merged by summing their quantities.

Stock admission follows a sequential rule (carts in arrival order, each
accepted only if all its lines fit what earlier accepted carts left) but
runs as a few distributed rounds; see :func:`admit_by_stock`.

Joins with customers, products or carts carry a merge hint: Spark judges a
table by its compressed size and would broadcast millions of its rows, each
time through the driver.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from itertools import accumulate, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, new_run_dir

log = logging.getLogger(__name__)

# Rejection reasons in the order they are checked.
REASONS = ["missing_fields", "empty_cart", "unknown_customer", "unknown_product", "bad_quantity",
           "out_of_stock"]

# Stock admission goes through 2 ** BLOCK_BITS consecutive carts at a time.
BLOCK_BITS = 16
OPEN, ACCEPTED, REJECTED = 0, 1, 2
SETTLED_LINES = "cart_id long, product_id long, quantity long, stock long, at long, block long, state int"

# Recorded sale lines are numbered cart_id * LINES_PER_CART + line number.
LINES_PER_CART = 100_000


def build_carts(scans: DataFrame) -> DataFrame:
    """Cart lines from till scans: net quantity per (cart, product), kept when above 0.

    Scan events repeated exactly count once; arrival order does not matter.
    """
    events = scans.distinct()
    return (events.groupBy("cart_id", "product_id")
            .agg(F.sum("quantity_change").cast("bigint").alias("quantity"))
            .where(F.col("quantity") > 0))


BUILD_CARTS_SQL = """
SELECT cart_id, product_id, CAST(sum(quantity_change) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM scans) GROUP BY cart_id, product_id HAVING sum(quantity_change) > 0
"""


def distinct_carts(carts: DataFrame) -> DataFrame:
    """One row per cart: resent carts are exact copies (hash-based ``distinct``)."""
    return carts.distinct()


def merged_lines(carts: DataFrame) -> DataFrame:
    """One line per (cart, product) with summed quantity; a NULL quantity makes it NULL."""
    lines = carts.select("cart_id", F.explode("items").alias("item")).select(
        "cart_id", F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity"))
    return (lines.groupBy("cart_id", "product_id")
            .agg(F.when(F.count("quantity") == F.count(F.lit(1)), F.sum("quantity"))
                 .cast("bigint").alias("quantity")))


def _first_reason(conditions: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, cond in reversed(conditions):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def validate_carts(carts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct cart with ``valid`` and the first failing ``reason``.

    Line checks are aggregated per cart before they meet the cart rows, so
    the join to products is on lines (hot products are split by adaptive
    skew handling) and the cart side moves one row per cart.
    """
    unique = distinct_carts(carts)
    lines = merged_lines(unique)
    checked = (lines.join(products.select("product_id", F.lit(True).alias("_known")).hint("merge"), "product_id", "left")
               .groupBy("cart_id")
               .agg(F.count(F.lit(1)).alias("_lines"),
                    F.max(F.col("_known").isNull()).alias("_unknown"),
                    F.max(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("_bad")))
    known_customers = customers.select("customer_id", F.lit(True).alias("_customer"))
    reason = _first_reason([
        ("missing_fields", F.col("customer_id").isNull() | F.col("items").isNull()),
        ("empty_cart", F.coalesce(F.col("_lines"), F.lit(0)) == 0),
        ("unknown_customer", F.col("_customer").isNull()),
        ("unknown_product", F.col("_unknown")),
        ("bad_quantity", F.col("_bad")),
    ])
    return (unique.join(known_customers.hint("merge"), "customer_id", "left")
            .join(checked.hint("merge"), "cart_id", "left")
            .select("cart_id", reason.alias("reason"),
                    F.coalesce("payment_method", F.lit("cash")).alias("payment_method"),
                    F.coalesce("notes", F.lit("")).alias("notes"))
            .select("cart_id", F.col("reason").isNull().alias("valid"), "reason", "payment_method", "notes"))


def valid_lines(carts: DataFrame, checks: DataFrame) -> DataFrame:
    """Merged lines of the carts that passed validation."""
    ok = checks.where("valid").select("cart_id")
    return merged_lines(distinct_carts(carts).join(ok.hint("merge"), "cart_id", "left_semi"))


def price_carts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart: distinct products, total quantity and gross at catalogue price."""
    return (lines.join(products.select("product_id", "price").hint("merge"), "product_id")
            .groupBy("cart_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum(F.col("price") * F.col("quantity")).cast("decimal(33,2)").alias("gross")))


def entitlements(memberships: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per customer: best percentage, best fixed amount, and whether any promotion applies.

    The best percentage gives the best percentage discount on any
    non-negative gross, so these three values settle every cart of the
    customer; the table has one row per customer with a promotion.
    """
    promos = memberships.select("customer_id", "segment_id").join(
        promotions.select("segment_id", "promotion_type", "promotion_value"), "segment_id")
    kind, value = F.col("promotion_type"), F.col("promotion_value")
    return promos.groupBy("customer_id").agg(
        F.max(F.when(kind == "percentage_discount", value)).alias("best_pct"),
        F.max(F.when(kind == "fixed_discount", value)).alias("best_fixed"))


def best_discount(priced: DataFrame, carts: DataFrame, memberships: DataFrame,
                  promotions: DataFrame) -> DataFrame:
    """The single most valuable promotion per priced cart, not capped, half up to 0.01."""
    owners = distinct_carts(carts).select("cart_id", "customer_id")
    offers = entitlements(memberships, promotions)
    pct = F.col("gross") * F.col("best_pct") / 100
    candidate = F.greatest(F.coalesce(pct, F.lit(0)), F.coalesce(F.col("best_fixed"), F.lit(0)), F.lit(0))
    return (priced.join(owners.hint("merge"), "cart_id").join(offers.hint("merge"), "customer_id", "left")
            .select("cart_id", "gross", F.round(candidate, 2).cast("decimal(33,2)").alias("discount")))


def settle_carts(discounted: DataFrame) -> DataFrame:
    """Cap the discount at gross; ``net = gross - discount``."""
    discount = F.least(F.col("discount"), F.col("gross"))
    return discounted.select("cart_id", "gross", discount.alias("discount"),
                             (F.col("gross") - discount).cast("decimal(33,2)").alias("net"))


def _settle_block(lines: pd.DataFrame) -> pd.DataFrame:
    """Go through the carts of one block in order and settle those whose outcome is certain.

    Per product two amounts are carried on: what carts accepted here took, and
    what they and the undecided carts would take together. ``stock`` becomes
    what all carts accepted before a line leave of it.
    """
    lines = lines.sort_values("at", kind="stable")
    states, stocks = [], []
    taken, claimed = defaultdict(int), {}
    columns = ("at", "product_id", "quantity", "stock", "claimed")
    for _, group in groupby(zip(*[lines[c].tolist() for c in columns]), key=itemgetter(0)):
        cart = list(group)
        for _, product, _, _, before in cart:
            claimed.setdefault(product, before)
        state = OPEN
        if any(taken[product] + quantity > stock for _, product, quantity, stock, _ in cart):
            state = REJECTED
        elif all(claimed[product] + quantity <= stock for _, product, quantity, stock, _ in cart):
            state = ACCEPTED
        stocks += [stock - taken[product] for _, product, _, stock, _ in cart]
        for _, product, quantity, _, _ in cart:
            taken[product] += quantity if state == ACCEPTED else 0
            claimed[product] += quantity if state != REJECTED else 0
        states += [state] * len(cart)
    return lines.drop(columns="claimed").assign(state=states, stock=stocks)


def _joined_blocks(undecided: DataFrame) -> list[tuple[int, int]]:
    """Every block with undecided carts and the block it goes into, neighbours together while they are small."""
    sizes = undecided.groupBy("block").agg(F.count_distinct("at").alias("carts")).orderBy("block").collect()
    before = accumulate((r["carts"] for r in sizes), initial=0)
    return [(r["block"], carts >> BLOCK_BITS) for r, carts in zip(sizes, before)]


def admit_by_stock(carts: DataFrame, lines: DataFrame, products: DataFrame,
                   starting_stock: DataFrame | None = None) -> DataFrame:
    """Admit carts in (received_at, cart_id) order if every line fits the stock left.

    Equal to the sequential rule, computed in rounds over blocks of
    consecutive carts. In a round every block learns, per product, what the
    carts accepted last in earlier blocks took and what the undecided ones
    there would take at most, and then goes through its own carts in order. A
    cart is rejected when a line does not fit beside the accepted carts, and
    accepted when every line fits even if all undecided carts before it get
    theirs. The first block always settles in whole, so every round makes
    progress. Only undecided carts go on to the next round, in new blocks as
    large as the first ones, so that blocks and rounds get few; each round is
    written to the checkpoint folder.

    ``carts`` has ``cart_id`` and ``received_at``; ``lines`` has one row per
    ``cart_id`` and ``product_id`` with a positive ``quantity``; stock comes
    from ``starting_stock`` (``product_id``, ``stock``) when given, else from
    ``products``. NULL stock admits nothing. Of a cart with several arrival
    times the first counts, of a product with several stocks the lowest.
    """
    spark = carts.sparkSession
    stock = (starting_stock if starting_stock is not None else products) \
        .groupBy("product_id").agg(F.min("stock").cast("long").alias("stock"))
    # Ids that rise with the order, partition by partition: their upper bits number the blocks.
    order = materialize(carts.groupBy("cart_id").agg(F.min("received_at").alias("received_at"))
                        .orderBy("received_at", "cart_id")
                        .select("cart_id", F.monotonically_increasing_id().alias("at")), "admission_order")
    live = materialize(lines.join(order.hint("merge"), "cart_id").join(stock.hint("merge"), "product_id", "left")
                       .select("cart_id", F.coalesce("product_id", F.lit(-1)).cast("long").alias("product_id"),
                               F.col("quantity").cast("long").alias("quantity"),
                               F.coalesce("stock", F.lit(-1)).alias("stock"), "at",
                               F.shiftright("at", BLOCK_BITS).alias("block"), F.lit(OPEN).alias("state")),
                       "admission_lines")
    earlier = Window.partitionBy("product_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    run = new_run_dir(spark, "admission")
    rounds = 0
    while (blocks := _joined_blocks(live.where(F.col("state") == OPEN))) or rounds == 0:
        rounds += 1
        log.info("stock admission round %d: %d blocks", rounds, len(blocks))
        amounts = {"taken": ACCEPTED, "claimed": OPEN}
        totals = live.where(F.col("state") != REJECTED).groupBy("product_id", "block").agg(*[
            F.sum(F.when(F.col("state") == state, F.col("quantity")).otherwise(0)).alias(c) for c, state in amounts.items()])
        before = totals.select("product_id", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in amounts])
        path = f"{run}/round={rounds}"
        live.where(F.col("state") == OPEN).join(before.hint("merge"), ["product_id", "block"]) \
            .join(F.broadcast(spark.createDataFrame(blocks, "block long, joined long")), "block") \
            .select("cart_id", "product_id", "quantity", (F.col("stock") - F.col("taken")).alias("stock"), "at",
                    F.col("joined").alias("block"), "claimed") \
            .groupBy("block").applyInPandas(_settle_block, SETTLED_LINES).write.parquet(path)
        live = spark.read.schema(SETTLED_LINES).parquet(path)
    # A cart is settled in one round only.
    return spark.read.schema(SETTLED_LINES).parquet(run).where(F.col("state") != OPEN) \
        .groupBy("cart_id").agg((F.max("state") == ACCEPTED).alias("admitted"))


def apply_stock(products: DataFrame, lines: DataFrame, admitted: DataFrame) -> DataFrame:
    """Stock per product after the admitted carts; NULL stock stays NULL with 0 sold."""
    sold = (lines.join(admitted.where("admitted").select("cart_id").hint("merge"), "cart_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("_sold")))
    return (products.select("product_id", F.col("stock").alias("stock_before"))
            .join(sold.hint("merge"), "product_id", "left")
            .select("product_id", "stock_before",
                    F.when(F.col("stock_before").isNull(), F.lit(0))
                    .otherwise(F.coalesce("_sold", F.lit(0))).cast("bigint").alias("sold"),
                    (F.col("stock_before") - F.coalesce("_sold", F.lit(0))).cast("bigint").alias("stock_after")))


def checkout(carts: DataFrame, customers: DataFrame, products: DataFrame, memberships: DataFrame,
             promotions: DataFrame, starting_stock: DataFrame | None = None) -> dict[str, DataFrame]:
    """Settle a batch of carts.

    Returns ``decisions`` (one row per distinct cart: status, reason,
    gross, discount, net), ``sales`` and ``items`` to record for accepted
    carts, and the new ``stock`` of every product.
    """
    checks = materialize(validate_carts(carts, customers, products), "cart_checks")
    lines = materialize(valid_lines(carts, checks), "cart_lines")
    admitted = admit_by_stock(carts, lines, products, starting_stock)
    accepted_lines = lines.join(admitted.where("admitted").select("cart_id").hint("merge"), "cart_id", "left_semi")
    priced = price_carts(accepted_lines, products)
    settled = settle_carts(best_discount(priced, carts, memberships, promotions))
    money = [F.col(c).cast("decimal(22,2)").alias(c) for c in ("gross", "discount", "net")]
    decisions = (checks.join(admitted.hint("merge"), "cart_id", "left").join(settled.hint("merge"), "cart_id", "left")
                 .select("cart_id",
                         F.when(F.col("valid") & F.col("admitted"), F.lit("accepted"))
                         .otherwise(F.lit("rejected")).alias("status"),
                         F.when(~F.col("valid"), F.col("reason"))
                         .when(~F.col("admitted"), F.lit("out_of_stock")).alias("reason"),
                         *money))
    decisions = materialize(decisions, "cart_decisions")
    unique = distinct_carts(carts)
    sales = (decisions.where(F.col("status") == "accepted")
             .join(unique.select("cart_id", "customer_id", "user_id", "created_at").hint("merge"), "cart_id")
             .join(checks.select("cart_id", "payment_method", "notes").hint("merge"), "cart_id")
             .select(F.col("cart_id").alias("transaction_id"), "customer_id", "user_id",
                     F.col("net").cast("decimal(12,2)").alias("total_amount"),
                     F.col("discount").cast("decimal(12,2)").alias("discount_amount"),
                     "payment_method", "notes", "created_at"))
    line_no = F.row_number().over(Window.partitionBy("cart_id").orderBy("product_id"))
    items = (accepted_lines.join(products.select("product_id", "price").hint("merge"), "product_id")
             .select((F.col("cart_id") * LINES_PER_CART + line_no).alias("item_id"),
                     F.col("cart_id").alias("transaction_id"), "product_id",
                     F.col("quantity").cast("int").alias("quantity"), "price"))
    stock_source = starting_stock if starting_stock is not None else products.select("product_id", "stock")
    stock = apply_stock(stock_source, lines, admitted)
    return {"decisions": decisions, "sales": sales, "items": items, "stock": stock}


_CART_CTE = """
WITH c AS (SELECT DISTINCT ON (cart_id) * FROM carts),
l AS (SELECT cart_id, it.product_id AS product_id, it.quantity AS quantity
      FROM (SELECT cart_id, unnest(items) AS it FROM c)),
m AS (SELECT cart_id, product_id,
             CASE WHEN count(quantity) = count(*) THEN sum(quantity) END AS quantity
      FROM l GROUP BY cart_id, product_id),
k AS (SELECT m.cart_id, count(*) AS n, bool_or(p.product_id IS NULL) AS unknown,
             bool_or(m.quantity IS NULL OR m.quantity <= 0) AS bad
      FROM m LEFT JOIN products p ON p.product_id = m.product_id GROUP BY m.cart_id),
r AS (SELECT c.cart_id,
             CASE WHEN c.customer_id IS NULL OR c.items IS NULL THEN 'missing_fields'
                  WHEN coalesce(k.n, 0) = 0 THEN 'empty_cart'
                  WHEN NOT EXISTS (SELECT 1 FROM customers x WHERE x.customer_id = c.customer_id)
                    THEN 'unknown_customer'
                  WHEN k.unknown THEN 'unknown_product'
                  WHEN k.bad THEN 'bad_quantity' END AS reason,
             coalesce(c.payment_method, 'cash') AS payment_method, coalesce(c.notes, '') AS notes
      FROM c LEFT JOIN k ON k.cart_id = c.cart_id),
v AS (SELECT m.* FROM m JOIN r ON r.cart_id = m.cart_id WHERE r.reason IS NULL),
pr AS (SELECT v.cart_id, count(*) AS lines, CAST(sum(v.quantity) AS BIGINT) AS quantity,
              sum(p.price * v.quantity) AS gross
       FROM v JOIN products p ON p.product_id = v.product_id GROUP BY v.cart_id),
bd AS (SELECT pr.cart_id, pr.gross,
              round(greatest(coalesce(max(CASE WHEN pm.promotion_type = 'percentage_discount'
                                                 THEN pr.gross * pm.promotion_value * 0.01
                                               WHEN pm.promotion_type = 'fixed_discount'
                                                 THEN pm.promotion_value ELSE 0 END), 0), 0), 2) AS discount
       FROM pr JOIN c ON c.cart_id = pr.cart_id
       LEFT JOIN segment_memberships sm ON sm.customer_id = c.customer_id
       LEFT JOIN promotions pm ON pm.segment_id = sm.segment_id
       GROUP BY pr.cart_id, pr.gross)
"""

VALIDATE_CARTS_SQL = _CART_CTE + """
SELECT cart_id, reason IS NULL AS valid, reason, payment_method, notes FROM r
"""

PRICE_CARTS_SQL = _CART_CTE + "SELECT cart_id, lines, quantity, gross FROM pr"

BEST_DISCOUNT_SQL = _CART_CTE + "SELECT cart_id, gross, discount FROM bd"

SETTLE_CARTS_SQL = _CART_CTE + """
SELECT cart_id, gross, least(discount, gross) AS discount, gross - least(discount, gross) AS net FROM bd
"""


def preview_discount(priced: DataFrame, carts: DataFrame, memberships: DataFrame,
                     promotions: DataFrame) -> DataFrame:
    """The till's preview next to the settled discount of each priced cart.

    The preview applies only the first promotion listed for the customer
    (lowest segment id, then promotion id), capped at gross and rounded
    half up; the settled discount is the best single promotion. ``differs``
    marks carts whose receipt shows another discount than the preview.
    """
    owners = distinct_carts(carts).select("cart_id", "customer_id")
    listed = (memberships.select("customer_id", "segment_id")
              .join(promotions.select("segment_id", "promotion_id", "promotion_type", "promotion_value"),
                    "segment_id")
              .groupBy("customer_id")
              .agg(F.min(F.struct("segment_id", "promotion_id", "promotion_type", "promotion_value"))
                   .alias("_first")))
    kind, value = F.col("_first.promotion_type"), F.col("_first.promotion_value")
    raw = (F.when(kind == "percentage_discount", F.col("gross") * value / 100)
           .when(kind == "fixed_discount", value).otherwise(F.lit(0)))
    preview = F.least(F.round(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), 2), F.col("gross"))
    settled = settle_carts(best_discount(priced, carts, memberships, promotions)).select(
        "cart_id", F.col("discount").alias("discount"))
    return (priced.join(owners.hint("merge"), "cart_id").join(listed.hint("merge"), "customer_id", "left")
            .select("cart_id", "gross", preview.cast("decimal(33,2)").alias("preview_discount"))
            .join(settled.hint("merge"), "cart_id")
            .withColumn("differs", F.col("preview_discount") != F.col("discount")))


PREVIEW_DISCOUNT_SQL = _CART_CTE + """,
fp AS (SELECT sm.customer_id, pm.promotion_type, pm.promotion_value,
              row_number() OVER (PARTITION BY sm.customer_id ORDER BY sm.segment_id, pm.promotion_id) AS r
       FROM segment_memberships sm JOIN promotions pm ON pm.segment_id = sm.segment_id),
pv AS (SELECT pr.cart_id, pr.gross,
              least(round(greatest(coalesce(CASE WHEN fp.promotion_type = 'percentage_discount'
                                                    THEN pr.gross * fp.promotion_value * 0.01
                                                  WHEN fp.promotion_type = 'fixed_discount'
                                                    THEN fp.promotion_value ELSE 0 END, 0), 0), 2), pr.gross)
                AS preview_discount
       FROM pr JOIN c ON c.cart_id = pr.cart_id
       LEFT JOIN fp ON fp.customer_id = c.customer_id AND fp.r = 1)
SELECT pv.cart_id, pv.gross, pv.preview_discount, least(bd.discount, bd.gross) AS discount,
       pv.preview_discount <> least(bd.discount, bd.gross) AS differs
FROM pv JOIN bd ON bd.cart_id = pv.cart_id
"""
