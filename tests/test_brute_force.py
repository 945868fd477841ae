"""Jobs without reference SQL, checked against brute-force Python, round trips or held-out accuracy."""

import collections
import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from salescope.operators import models
from salescope.plans import inputs, marts, reports
from salescope.streaming import events as streams

SCALES = ["sf0.01", "odd"]


def _root(data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return root


def _components(n_ids, links):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in n_ids}


def _norm(s):
    return s.strip().lower() if s is not None else None


@pytest.mark.parametrize("scale", SCALES)
def test_company_clusters_match_union_find(spark, data_dir, scale):
    rows = inputs.companies(spark, _root(data_dir, scale)).collect()
    keys = collections.defaultdict(list)
    for r in rows:
        d = _norm(r.domain)
        if d is not None:
            keys[("d", d[4:] if d.startswith("www.") else d)].append(r.company_id)
        n = _norm(r.company_name)
        if n is not None:
            keys[("n", n)].append(r.company_id)
    links = [(ids[0], i) for ids in keys.values() for i in ids[1:]]
    want = _components([r.company_id for r in rows], links)
    sizes = collections.Counter(want.values())
    got = {r.company_id: (r.cluster_id, r.cluster_size)
           for r in reports.company_duplicate_clusters(spark, _root(data_dir, scale)).collect()}
    assert got == {i: (c, sizes[c]) for i, c in want.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_contact_clusters_match_union_find(spark, data_dir, scale):
    rows = inputs.contacts(spark, _root(data_dir, scale)).collect()
    keys = collections.defaultdict(list)
    for r in rows:
        if _norm(r.email) is not None:
            keys[("e", _norm(r.email))].append(int(r.contact_id))
        if r.company_id is not None and _norm(r.first_name) is not None and _norm(r.last_name) is not None:
            keys[("n", r.company_id, _norm(r.first_name), _norm(r.last_name))].append(int(r.contact_id))
    links = [(ids[0], i) for ids in keys.values() for i in ids[1:]]
    want = _components([int(r.contact_id) for r in rows], links)
    sizes = collections.Counter(want.values())
    got = {int(r.contact_id): (int(r.cluster_id), r.cluster_size)
           for r in reports.contact_identity_clusters(spark, _root(data_dir, scale)).collect()}
    assert got == {i: (c, sizes[c]) for i, c in want.items()}


STAGE_COLS = ["entered_pre_pitch_at", "entered_pitching_at", "entered_product_testing_at",
              "entered_price_offering_at", "entered_contract_negotiation_at"]
LABELS = ["Pre-pitch", "Pitching", "Product Testing", "Price Offering", "Contract Negotiation"]


@pytest.mark.parametrize("scale", SCALES)
def test_stage_paths(spark, data_dir, scale):
    root = _root(data_dir, scale)
    deals = inputs.deals(spark, root).collect()
    backward, pairs = {}, collections.defaultdict(list)
    for d in deals:
        path = [(i, getattr(d, c)) for i, c in enumerate(STAGE_COLS) if getattr(d, c) is not None]
        steps = list(zip(path, path[1:]))
        n = sum(1 for (_, a), (_, b) in steps if b < a)
        if n:
            backward[d.deal_id] = n
        for (i, a), (j, b) in steps:
            pairs[(LABELS[i], LABELS[j])].append((b.date() - a.date()).days)
    got = {r.deal_id: r.backward_pairs for r in reports.stage_time_anomalies(spark, root).collect()}
    assert got == backward
    got = {(r.from_stage, r.to_stage): (r.transitions, r.avg_days, r.negative_transitions)
           for r in reports.stage_transition_durations(spark, root).collect()}
    assert set(got) == set(pairs)
    for k, days in pairs.items():
        n, avg, neg = got[k]
        assert n == len(days) and neg == sum(1 for x in days if x < 0)
        assert math.isclose(avg, sum(days) / len(days), rel_tol=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_win_probability_chain_solves_the_chain(spark, data_dir, scale):
    root = _root(data_dir, scale)
    rows = inputs.enriched(spark, root).where(F.col("outcome").isin("won", "lost")).collect()
    flags = ["entered_pre_pitch", "entered_pitching", "entered_product_testing", "entered_price_offering",
             "entered_contract_negotiation"]
    trans = collections.Counter()
    through = collections.Counter()
    for r in rows:
        path = [i + 1 for i, f in enumerate(flags) if getattr(r, f)] + [r.outcome]
        for a, b in zip(path, path[1:]):
            trans[(a, b)] += 1
        for s in set(path[:-1]):
            through[s] += 1
    out = collections.Counter()
    for (a, _), n in trans.items():
        out[a] += n
    win = {"won": 1.0, "lost": 0.0}
    for s in range(5, 0, -1):
        if out[s]:
            win[s] = sum(n / out[s] * win.get(b, 0.0) for (a, b), n in trans.items() if a == s)
    got = {r.stage_order: (r.stage_name, r.deals_through, r.win_probability)
           for r in reports.stage_win_probability_chain(spark, root).collect()}
    assert set(got) == {s for s in range(1, 6) if out[s]}
    for s, (name, n, p) in got.items():
        assert name == LABELS[s - 1] and n == through[s]
        assert math.isclose(p, win[s], rel_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_histogram_and_emails(spark, data_dir, scale):
    root = _root(data_dir, scale)
    won = [float(r.amount) for r in inputs.deals(spark, root).where("is_closed_won AND amount IS NOT NULL")
           .collect()]
    lo, hi = min(won), max(won)
    counts = collections.Counter(
        1 if hi == lo else min(int((a - lo) * 10 // (hi - lo)) + 1, 10) for a in won)
    got = {r.bin: r.deals for r in reports.deal_size_histogram(spark, root).collect()}
    assert got == dict(counts) and sum(got.values()) == len(won)

    groups = collections.defaultdict(set)
    for r in inputs.contacts(spark, root).collect():
        if r.email is not None:
            groups[r.email.strip().lower()].add(r.contact_id)
    want = {e: sorted(ids) for e, ids in groups.items() if len(ids) > 1}
    got = {r.email: r.contact_ids for r in reports.contact_duplicate_emails(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approximations_within_stated_error(spark, data_dir, scale):
    root = _root(data_dir, scale)

    def ok(est, exact):
        return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)

    exact = {r.month: r.active_users for r in reports.monthly_active_users(spark, root).collect()}
    est = {r.month: r.active_users_est for r in reports.approx_monthly_active_users(spark, root).collect()}
    assert set(est) == set(exact) and all(ok(est[m], exact[m]) for m in exact)

    users = collections.defaultdict(set)
    for r in inputs.timed(spark, root).where("user_id IS NOT NULL AND organization_id IS NOT NULL").collect():
        users[r.organization_id].add(r.user_id)
    est = {r.organization_id: r.users_est for r in reports.approx_distinct_users_by_org(spark, root).collect()}
    assert set(est) == set(users) and all(ok(est[o], len(u)) for o, u in users.items())

    exact = {r.cohort_month: r for r in marts.cohort_retention_mart(spark, root).collect()}
    est = {r.cohort_month: r for r in reports.approx_cohort_retention(spark, root).collect()}
    assert set(est) == set(exact)
    for m, e in exact.items():
        a = est[m]
        assert ok(a.starting_users, e.starting_users)
        for n in (1, 2, 3):
            assert ok(getattr(a, f"m{n}_returning"), getattr(e, f"m{n}_returning"))
            assert abs(getattr(a, f"retention_rate_m{n}") - getattr(e, f"retention_rate_m{n}")) <= 3

    deals = inputs.deals(spark, root).where("is_closed_won AND amount IS NOT NULL AND deal_type IS NOT NULL")
    by_type = collections.defaultdict(list)
    for r in deals.collect():
        by_type[r.deal_type].append(float(r.amount))
    for r in reports.approx_deal_size_quantiles(spark, root).collect():
        vals = sorted(by_type[r.deal_type])
        assert r.deals == len(vals)
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, 0.01 * len(vals))
            assert ranks and min(abs(k - p * len(vals)) for k in ranks) <= tol + 1


def test_top_organizations_and_formatting(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    counts = collections.Counter(r.organization_id for r in inputs.timed(spark, root).collect()
                                 if r.organization_id is not None)
    top = reports.approx_top_organizations(spark, root).collect()
    c20 = sorted(counts.values(), reverse=True)[19]
    assert len(top) == 20 and all(counts[r.organization_id] >= c20 for r in top)
    for r in reports.formatted_revenue_report(spark, root).collect():
        raw = [x for x in reports.revenue_by_deal_type(spark, root).collect() if x.deal_type == r.deal_type][0]
        assert r.total_revenue == f"€{raw.total:,.0f}" and r.deals == str(raw.deals)


def test_win_model_beats_chance_on_held_out_deals(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    feats = models.labelled_deals(models.deal_features(inputs.enriched(spark, root), inputs.companies(spark, root)))
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    auc = BinaryClassificationEvaluator().evaluate(models.train_win_model(train).transform(test))
    assert auc > 0.6
    scored = reports.deal_win_probability(spark, root).collect()
    assert scored and all(0.0 <= r.win_probability <= 1.0 for r in scored)


def test_churn_model_beats_chance_on_held_out_users(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    train, _ = models.churn_training_rows(inputs.user_events(spark, root, "event_name"))
    users = train.select("user_id").distinct()
    held = users.sample(fraction=0.3, seed=5)
    fit = train.join(held, "user_id", "left_anti")
    test = train.join(held, "user_id", "left_semi")
    auc = BinaryClassificationEvaluator().evaluate(models.train_churn_model(fit).transform(test))
    assert auc > 0.55


def test_forecast_recovers_a_linear_trend(spark):
    import datetime as dt

    from salescope.operators.models import won_revenue_forecast

    # Made-up monthly wins growing by exactly 100 a month.
    rows = [(dt.date(2024, m, 1), "won", 1000 + 100 * (m - 1)) for m in range(1, 13)]
    enriched = spark.createDataFrame(rows, "close_month date, outcome string, amount int")
    out = {r.month: r for r in won_revenue_forecast(enriched, horizon=3).collect()}
    assert math.isclose(out[dt.date(2025, 3, 1)].forecast_revenue, 1000 + 100 * 14, rel_tol=1e-9)
    assert out[dt.date(2025, 1, 1)].is_forecast and not out[dt.date(2024, 5, 1)].is_forecast


def test_loads_and_marts_round_trip(spark, data_dir):
    root = _root(data_dir, "sf0.001")
    first = {r.table_name: r.rows_loaded for r in marts.load_raw_sources(spark, root).collect()}
    again = {r.table_name: r.rows_loaded for r in marts.load_raw_sources(spark, root).collect()}
    want = {t: inputs.raw(spark, root, t).count() for t in first}
    assert first == again == want
    built = {r.mart_name: r.row_count for r in marts.build_all_marts(spark, root).collect()}
    rebuilt = {r.mart_name: r.row_count for r in marts.build_all_marts(spark, root).collect()}
    assert built == rebuilt and built["funnel_conversion_mart"] == 5 and built["acv_mart"] == 1
    closed_months = (inputs.enriched(spark, root).where("is_closed AND close_date IS NOT NULL")
                     .select("close_month").distinct().count())
    assert built["win_rate_trend_mart"] == closed_months


def test_quarantine_partitions_rows(spark, data_dir):
    from salescope.operators.quality import event_rejection_reason
    from salescope.sources import table_location

    root = _root(data_dir, "odd")
    bad = reports.events_quarantine(spark, root)
    raw = inputs.raw(spark, root, "backend_events").withColumn("reason", event_rejection_reason())
    key = ["event_id", "received_at"]
    rejected = raw.where("reason IS NOT NULL").select(*key).distinct()
    assert bad.count() == rejected.count() == bad.join(rejected, key, "left_semi").count()
    # Rows that share a key with a rejected one but are valid themselves are staged.
    staged = spark.read.parquet(table_location(spark, root, "staged", "events"))
    assert staged.count() == raw.where("reason IS NULL").select("event_id").distinct().count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"bad_time", "no_user", "bad_name"}
    streamed = streams.stream_ingest_events(spark, root)
    # Every streamed event comes from a raw row that passes validation on its own.
    valid_rows = (inputs.raw(spark, root, "backend_events").where(event_rejection_reason().isNull())
                  .select("event_id", "received_at"))
    assert streamed.join(valid_rows, ["event_id", "received_at"], "left_anti").count() == 0
    assert streams.read_quarantine(spark, root).count() == bad.count()


def test_data_tests_report(spark, data_dir):
    report = {(r.table_name, r.column_name, r.check_name): r for r in
              marts.staging_data_tests(spark, _root(data_dir, "sf0.01")).collect()}
    assert len(report) == 14
    assert report[("staged_deals", "deal_id", "unique")].passed
    assert not report[("staged_events", "event_name", "accepted_values")].passed
    nulls = inputs.deals(spark, _root(data_dir, "sf0.01")).where("amount IS NULL").count()
    assert report[("staged_deals", "amount", "not_null")].failures == nulls


def _brute_sessions(rows, gap):
    by_user = collections.defaultdict(list)
    for user, at in rows:
        by_user[user].append(at)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((user, start, prev, n))
    return out


def test_sessions_match_brute_force(spark):
    import datetime as dt
    import random

    # Made-up event times: a busy user active across many hour edges (chains over several
    # buckets, gaps of exactly 30 minutes, equal times, bursts inside one minute) beside
    # quiet users with gaps just over the limit.
    rng = random.Random(11)
    base = dt.datetime(2024, 3, 9, 22, 45)
    rows = [("busy", base + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))) for _ in range(3000)]
    rows += [("busy", base + dt.timedelta(hours=7, minutes=30 * k)) for k in range(6)]
    rows += [("busy", base + dt.timedelta(hours=12, seconds=s)) for s in (0, 0, 1, 59, 61)]
    rows += [("quiet", dt.datetime(2024, 1, 1, 0, 59, 59)), ("quiet", dt.datetime(2024, 1, 1, 1, 29, 59)),
             ("quiet", dt.datetime(2024, 1, 1, 2, 0, 0)), ("quiet", dt.datetime(2024, 1, 1, 2, 30, 0, 1)),
             ("solo", dt.datetime(2024, 11, 3, 1, 30))]
    df = spark.createDataFrame(rows, "user_id STRING, event_at TIMESTAMP_NTZ")
    got = streams.sessions_of(df).collect()
    want = _brute_sessions(rows, dt.timedelta(minutes=30))
    assert sorted(tuple(r) for r in got) == sorted(want)
