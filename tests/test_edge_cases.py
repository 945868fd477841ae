"""Jobs on hand-made rows with the awkward cases; expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.operators import revenue
from salescope.operators.funnel import stage_entries
from salescope.plans import inputs, marts, reports
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def root(spark):
    return write_tables(spark)


def test_outcomes_and_last_stage(spark, root):
    rows = {r.deal_id: r for r in inputs.enriched(spark, root).collect()}
    assert [rows[i].outcome for i in range(1, 9)] == ["won", "won", "lost", "won", "open", "open", "lost", "won"]
    assert rows[3].last_stage_reached == "Contract Negotiation"
    assert rows[6].last_stage_reached == "Unknown"
    assert rows[1].days_in_contract_negotiation == 1  # 23:00 to 01:00 crosses one midnight
    assert rows[7].close_date is None and rows[7].close_month is None
    assert rows[2].close_half_year == "2024-H1" and rows[3].close_half_year == "2024-H2"


def test_customer_count_and_contract_value(spark, root):
    assert marts.total_customers_mart(spark, root).collect()[0][0] == 2
    acv = marts.acv_mart(spark, root).collect()[0]
    assert (acv.total_revenue, acv.total_contracts, acv.average_contract_value) == (6000.0, 4, 1500.0)


def test_funnel(spark, root):
    assert [r.deals_entered for r in stage_entries(inputs.deals(spark, root)).orderBy("stage_order").collect()] \
        == [4, 6, 2, 3, 3]
    rows = marts.funnel_conversion_mart(spark, root).orderBy("stage_order").collect()
    assert [r.pct_of_prev_stage for r in rows] == [None, 150.0, 33.3, 150.0, 100.0]
    last = rows[-1]
    assert (last.deals_won, last.deals_lost, last.deals_open, last.win_rate_pct) == (1, 1, 1, 33.3)
    assert (last.avg_days_neg_won, last.avg_days_neg_lost) == (1.0, 10.0)
    assert (last.avg_deal_size_won, last.avg_deal_size_lost) == (1000.0, 500.0)
    assert all(r.deals_won is None for r in rows[:-1])


def test_share_of_first_and_lost_share(spark, root):
    shares = [r.pct_of_first for r in reports.stage_share_of_first(spark, root).orderBy("stage_order").collect()]
    assert shares == [100.0, 150.0, 50.0, 75.0, 75.0]
    assert tuple(reports.lost_stage_share(spark, root).collect()[0]) == (2, 1, 50.0)


def test_win_rate_trend(spark, root):
    rows = [tuple(r) for r in marts.win_rate_trend_mart(spark, root).orderBy("close_month").collect()]
    assert rows == [
        (dt.date(2024, 2, 1), "2024-H1", 2, 2, 0, 100.0, 3000.0, 1500.0, 100.0),
        (dt.date(2024, 6, 1), "2024-H1", 1, 1, 0, 100.0, 3000.0, 3000.0, 100.0),
        (dt.date(2024, 7, 1), "2024-H2", 2, 1, 1, 50.0, None, None, 33.3),
        (dt.date(2024, 8, 1), "2024-H2", 1, 0, 0, 0.0, None, None, 33.3),
    ]


def test_cohort_retention_cut_off(spark, root):
    rows = [tuple(r) for r in marts.cohort_retention_mart(spark, root, as_of="2025-03-15")
            .orderBy("cohort_month").collect()]
    assert rows == [
        (dt.date(2024, 11, 1), 3, 1, 1, 1, 33.33, 33.33, 33.33),
        (dt.date(2025, 2, 1), 1, 1, 0, 0, 100.0, 0.0, 0.0),
    ]
    later = marts.cohort_retention_mart(spark, root, as_of="2025-06-01").orderBy("cohort_month").collect()
    assert tuple(later[-1]) == (dt.date(2025, 3, 1), 1, 0, 0, 0, 0.0, 0.0, 0.0)
    matrix = reports.retention_matrix(spark, root).collect()
    assert dt.date(2025, 3, 1) not in {r.cohort_month for r in matrix}


def test_strict_amount_fails_the_job(spark, root, tmp_path):
    from pyspark.errors import PySparkException
    from salescope.operators.staging import clean_deals

    raw = inputs.raw(spark, root, "deals").withColumn("amount", F.lit("12k"))  # made-up bad amount
    with pytest.raises(PySparkException):
        clean_deals(raw).collect()


def test_plans_have_no_python_evaluation(spark, root):
    import contextlib
    import io

    for job in (marts.funnel_conversion_mart, reports.retention_matrix, reports.dashboard_kpis):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            job(spark, root).explain(mode="formatted")
        plan = text.getvalue()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_small_building_blocks(spark, root):
    from salescope.operators.deals import close_periods, deal_durations
    from salescope.operators.quality import ordered_report
    from salescope.operators.retention import complete_cohorts, drop_latest_cohort, user_cohorts

    deals = inputs.deals(spark, root)
    rows = {r.deal_id: r for r in close_periods(deal_durations(deals)).collect()}
    assert rows[1].days_in_contract_negotiation == 1 and rows[3].close_half_year == "2024-H2"
    cohorts = user_cohorts(inputs.user_events(spark, root)).groupBy("cohort_month").count()
    assert {r.cohort_month for r in complete_cohorts(cohorts, "2025-03-15").collect()} == {
        dt.date(2024, 11, 1), dt.date(2025, 2, 1)}
    assert dt.date(2025, 3, 1) not in {r.cohort_month for r in drop_latest_cohort(cohorts).collect()}
    by_country = reports.customers_by_country(spark, root)
    assert [r.country for r in ordered_report(by_country, "customers", True, "country").collect()] == [
        "France", "Germany"]


def test_contact_lifecycle_mix_folds_case_and_groups_companies(spark):
    from salescope.operators.customers import contact_lifecycle_mix

    # Made-up staged rows: company 1 has a won deal, company 2 has none, company 9 is
    # missing from the company table; stage texts differ only by case and outer spaces.
    companies = spark.createDataFrame([(1,), (2,), (2,)], "company_id BIGINT")
    deals = spark.createDataFrame([(1, True), (2, False), (9, True), (None, True)],
                                  "company_id BIGINT, is_closed_won BOOLEAN")
    contacts = spark.createDataFrame([
        ("a", "Customer", 1), ("b", " customer\t", 1), ("b", " customer\t", 1), ("c", "LEAD", 2),
        ("d", "lead", 2), ("e", "  ", 2), ("f", None, None), ("g", "Lead", 9), (None, "lead", 2),
    ], "contact_id STRING, lifecycle_stage STRING, company_id BIGINT")
    got = {(r.lifecycle_stage, r.company_group): (r.contacts, r.spellings)
           for r in contact_lifecycle_mix(companies, deals, contacts).collect()}
    assert got == {
        ("customer", "customer"): (2, 2),
        ("lead", "prospect"): (2, 2),
        (None, "prospect"): (1, 1),
        (None, "unknown"): (1, 0),
        ("lead", "unknown"): (1, 1),
    }


def test_histogram_keeps_amounts_below_an_edge_in_their_bin(spark):
    from salescope.operators.revenue import deal_size_histogram

    amounts = ["0", "29999999", "30000000", "99999999", "100000000"]
    deals = spark.createDataFrame([(a,) for a in amounts], "a string").selectExpr(
        "true AS is_closed_won", "true AS is_closed", "cast(a AS decimal(38,9)) AS amount")
    assert {r.bin: r.deals for r in deal_size_histogram(deals).collect()} == {1: 1, 3: 1, 4: 1, 10: 2}


def test_time_text_with_a_trailing_new_line_is_null(spark):
    from salescope.functions import parse_time

    rows = spark.createDataFrame([("2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00",)], "t string")
    assert [r.x is None for r in rows.select(parse_time("t").alias("x")).collect()] == [True, False]


def test_forecast_counts_months_without_revenue_as_history(spark):
    import datetime as dt

    from salescope.operators.models import won_revenue_forecast

    rows = [("won", dt.date(2024, 1, 1), 100), ("won", dt.date(2024, 2, 1), None), ("won", dt.date(2024, 4, 1), 100)]
    enriched = spark.createDataFrame(rows, "outcome string, close_month date, amount int")
    out = {r.month.month: (r.won_revenue, r.is_forecast) for r in won_revenue_forecast(enriched, horizon=1).collect()}
    assert out == {1: (100.0, False), 2: (0.0, False), 3: (0.0, False), 4: (100.0, False), 5: (None, True)}


def test_long_chain_is_one_cluster(spark):

    from salescope.operators.clusters import connected_components

    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {(r.label, r["count"]) for r in connected_components(spark.range(302), chain).groupBy(
        "label").count().collect()} == {(0, 301), (301, 1)}


def test_stream_reads_a_folder_by_any_path(spark, tmp_path):
    import os

    from salescope.streaming.events import event_stream, run_until_caught_up
    from tests.fixtures import write_tables

    root, counts = write_tables(spark), []
    for number, path in enumerate((root, f"file:{root}", f"file://{root}")):
        run_until_caught_up(event_stream(spark, path), os.path.join(tmp_path, str(number)),
                            lambda batch, _: counts.append(batch.count()))
    assert counts == [13, 13, 13]


def test_display_means_are_rounded_from_the_exact_quotient(spark):
    rows = [("new", True, a) for a in ("0.125", "0.125", "0.125000001")] + [("old", True, "0.125"), ("none", True, None)]
    deals = spark.createDataFrame(rows, "deal_type string, is_closed_won boolean, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(38,9)"))
    shown = {r.deal_type: r.avg_amount for r in revenue.format_report(revenue.revenue_by_deal_type(deals)).collect()}
    # Just above the middle goes up, the middle itself to the even digit.
    assert shown == {"new": "€0.13", "old": "€0.12", "none": None}
