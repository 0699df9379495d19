"""Each report equals its plain-SQL statement over the same tables."""

from __future__ import annotations

import pytest

from tokoflow.operators import catalog, quality, sales, segments
from tokoflow.plans import reports

from .compare import assert_same_rows

CASES = [
    (reports.rfm, sales.RFM_SQL),
    (reports.rfm_named, sales.RFM_NAMED_SQL),
    (reports.daily_turnover, sales.DAILY_TURNOVER_SQL),
    (reports.turnover_summary, sales.TURNOVER_SUMMARY_SQL),
    (reports.turnover_report, sales.TURNOVER_REPORT_SQL),
    (reports.turnover_comparison, sales.TURNOVER_COMPARISON_SQL),
    (reports.monthly_turnover, sales.MONTHLY_TURNOVER_SQL),
    (reports.dashboard_kpis, sales.DASHBOARD_KPIS_SQL),
    (reports.daily_counts, sales.DAILY_COUNTS_SQL),
    (reports.receipt_totals, sales.RECEIPT_TOTALS_SQL),
    (reports.receipt_lines, sales.RECEIPT_LINES_SQL),
    (reports.missing_sales_days, sales.MISSING_SALES_DAYS_SQL),
    (reports.transaction_ledger, sales.TRANSACTION_LEDGER_SQL),
    (reports.recent_transactions, sales.RECENT_TRANSACTIONS_SQL),
    (reports.top_customers, sales.TOP_CUSTOMERS_SQL),
    (reports.customer_history, sales.CUSTOMER_HISTORY_SQL),
    (reports.member_rfm, segments.MEMBER_RFM_SQL),
    (reports.segment_profile, segments.SEGMENT_PROFILE_SQL),
    (reports.segment_sizes, segments.SEGMENT_SIZES_SQL),
    (reports.segment_share, segments.SEGMENT_SHARE_SQL),
    (reports.segment_discount_total, segments.SEGMENT_DISCOUNT_TOTAL_SQL),
    (reports.rfm_points, segments.RFM_POINTS_SQL),
    (reports.never_purchased, segments.NEVER_PURCHASED_SQL),
    (reports.customer_directory, segments.CUSTOMER_DIRECTORY_SQL),
    (reports.segment_members, segments.SEGMENT_MEMBERS_SQL),
    (reports.customer_offers, segments.CUSTOMER_OFFERS_SQL),
    (reports.segment_discount_history, segments.SEGMENT_DISCOUNT_HISTORY_SQL),
    (reports.segment_monthly_turnover, segments.SEGMENT_MONTHLY_TURNOVER_SQL),
    (reports.default_promotions, segments.DEFAULT_PROMOTIONS_SQL),
    (reports.rank_clusters, segments.RANK_CLUSTERS_SQL),
    (reports.list_segments, segments.LIST_SEGMENTS_SQL),
    (reports.search_customers, catalog.SEARCH_CUSTOMERS_SQL),
    (reports.quick_search_customers, catalog.QUICK_SEARCH_CUSTOMERS_SQL),
    (reports.search_products, catalog.SEARCH_PRODUCTS_SQL),
    (reports.resolve_products, catalog.RESOLVE_PRODUCTS_SQL),
    (reports.paginate_customers, catalog.PAGINATE_CUSTOMERS_SQL),
    (reports.segment_member_pages, catalog.SEGMENT_MEMBER_PAGES_SQL),
    (reports.ledger_pages, catalog.LEDGER_PAGES_SQL),
    (reports.list_users, catalog.LIST_USERS_SQL),
    (reports.low_stock, catalog.LOW_STOCK_SQL),
    (reports.stock_bands, catalog.STOCK_BANDS_SQL),
    (reports.validate_customers, quality.VALIDATE_CUSTOMERS_SQL),
    (reports.validate_products, quality.VALIDATE_PRODUCTS_SQL),
    (reports.validate_promotions, quality.VALIDATE_PROMOTIONS_SQL),
    (reports.validate_segments, quality.VALIDATE_SEGMENTS_SQL),
    (reports.validate_users, quality.VALIDATE_USERS_SQL),
    (reports.customer_conflicts, quality.CUSTOMER_CONFLICTS_SQL),
    (reports.sku_conflicts, quality.SKU_CONFLICTS_SQL),
    (reports.find_orphans, quality.FIND_ORPHANS_SQL),
    (reports.duplicate_customers, quality.DUPLICATE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def test_resolve_products_odd_terms(spark, duck, tables_dir):
    # Terms with wildcards, short terms, mixed case and an escape character.
    terms = ["PRD-007", "be%as", "_", "%", "k", "Ga", "zz_", "100\\%", "PRD-0", "ber"]
    got = reports.resolve_products(spark, tables_dir, terms=tuple(terms))
    values = ", ".join("('" + t.replace("'", "''") + "')" for t in terms)
    sql = catalog.RESOLVE_PRODUCTS_SQL.replace(
        "VALUES ('PRD-007'), ('prd-007'), ('beras'), ('PRD-01'), (''), ('zzzz')", "VALUES " + values)
    assert_same_rows(got, duck, sql)


def test_approx_daily_customers_bounds(spark, duck, tables_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck.execute("""
        SELECT CAST(created_at AS DATE), count(DISTINCT transaction_id), count(DISTINCT customer_id)
        FROM pos_transactions WHERE created_at IS NOT NULL GROUP BY 1""").fetchall()}
    got = {r["sale_date"]: (r["transactions"], r["customers_approx"])
           for r in reports.approx_daily_customers(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, (sales_count, customers) in exact.items():
        assert got[day][0] == sales_count
        if customers < 100:
            assert got[day][1] == customers
        else:
            assert abs(got[day][1] - customers) <= 0.05 * customers
