"""Reports on small made-up tables, with values worked out by hand."""

import datetime as dt

import pytest

from salescope.operators import link_repair
from salescope.plans import reports
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def root(spark):
    return write_tables(spark)


def rows(df):
    """All rows as tuples in a fixed order, floats to two places."""
    return sorted((tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def month(year, number):
    return dt.date(year, number, 1)


def test_win_rate_over_three_months(spark, root):
    # The last month has a closed deal that is neither won nor lost.
    assert rows(reports.rolling_win_rate_3m(spark, root)) == [
        (month(2024, 2), 2, 2, 100.0), (month(2024, 6), 1, 1, 100.0),
        (month(2024, 7), 3, 2, 66.7), (month(2024, 8), 4, 2, 50.0)]


def test_revenue_subtotals(spark, root):
    # A company without an industry has a row of its own, apart from its country's subtotal.
    assert rows(reports.revenue_rollup_country_industry(spark, root)) == [
        ("country", "France", None, 1, 2000.0), ("country", "Germany", None, 2, 4000.0),
        ("country_industry", "France", None, 1, 2000.0), ("country_industry", "Germany", "Dental", 2, 4000.0),
        ("total", None, None, 3, 6000.0)]


def test_age_of_open_deals(spark, root):
    assert rows(reports.open_deal_aging(spark, root, "2024-08-01")) == [("0-30", 1, 200.0), ("31-90", 1, 700.0)]


def test_retention_in_long_form(spark, root):
    assert rows(reports.retention_long(spark, root)) == [
        ("2024-11", "M1 %", 33.3), ("2024-11", "M2 %", 33.3), ("2024-11", "M3 %", 33.3),
        ("2025-02", "M1 %", 100.0), ("2025-02", "M2 %", 0.0), ("2025-02", "M3 %", 0.0)]
    # A month that is not over yet is left out.
    assert rows(reports.cohort_retention_curve(spark, root, 2, "2025-03-15")) == [
        (month(2024, 11), 0, 3, 100.0), (month(2024, 11), 1, 1, 33.33), (month(2024, 11), 2, 1, 33.33),
        (month(2025, 2), 0, 1, 100.0)]


def test_companies_of_unlinked_records(spark):
    companies = spark.createDataFrame(
        [(1, "Acme ", "www.acme.example"), (2, "Twin", "twin.example"), (3, "twin", None), (None, None, None)],
        "company_id long, company_name string, domain string")
    deals = spark.createDataFrame(
        [(1, "ACME - new - pilot", None), (2, "acme - renewal", 77), (3, "Twin - pilot", None), (4, "no company", None),
         (5, None, None), (6, "Acme - linked", 1), (7, " - nameless", None)],
        "deal_id long, deal_name string, hubspot_company_id long")
    contacts = spark.createDataFrame(
        [("1", "a@ACME.example", None), ("2", "b@other.example", None), ("3", None, None), ("4", "c@twin.example", 2)],
        "contact_id string, email string, hubspot_company_id long")
    assert rows(link_repair.crm_link_repair(deals, contacts, companies)) == [
        ("contact", "1", 1, 1), ("contact", "2", 0, None), ("contact", "3", 0, None),
        ("deal", "1", 0, None), ("deal", "2", 1, 1), ("deal", "3", 2, None), ("deal", "4", 0, None),
        ("deal", "5", 0, None), ("deal", "7", 0, None)]
