"""Jobs that build on their earlier runs: stopped, run again, and compared with a plain recount. All rows are made up."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salescope.operators import company_records, leaving
from salescope.operators.history import DealHistory
from salescope.operators.staging import ACCEPTED_EVENT_NAMES
from salescope.plans import inputs, marts, updates
from salescope.sources import RAW_SCHEMAS
from salescope.sources.steps import Steps
from tests.fixtures import write_tables


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def day(n):
    return dt.date(2024, 1, n)


def test_history_goes_on_after_a_stop(spark, monkeypatch):
    exports = {1: {1: "Created", 2: "Created"}, 2: {1: "Created", 2: "Pitching", 3: "Created"}, 3: {1: "won", 2: "Pitching"},
               4: {1: "won", 2: "Created", 3: None}}
    folder = new_folder() + "/history"

    def take(days):
        history = DealHistory(spark, folder)
        for n in days:
            rows = [(deal, state) for deal, state in exports[n].items()] * 2
            history.take(day(n), spark.createDataFrame(rows, "deal_id long, state string"))
        return history

    take([1, 2])
    # The third export is stopped after its tables are written, but before they count.
    with monkeypatch.context() as stopped:
        stopped.setattr(Steps, "finish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            take([3])
    got = {tuple(r) for r in take([1, 2, 3, 4, 4]).versions().collect()}
    assert got == {
        (1, "Created", day(1), day(3)), (1, "won", day(3), None),
        (2, "Created", day(1), day(2)), (2, "Pitching", day(2), day(4)), (2, "Created", day(4), None),
        (3, "Created", day(2), day(4)), (3, None, day(4), None)}
    with pytest.raises(ValueError, match="comes after"):
        DealHistory(spark, folder).take(dt.date(2023, 12, 1), spark.createDataFrame([(1, "x")], "deal_id long, state string"))


def test_retention_updates_resume_and_end_in_the_mart(spark, monkeypatch):
    root = new_folder()
    # u1 seems to begin in February until an older event of January arrives in March.
    events = [("u1", "2024-02-03", 2), ("u2", "2024-02-05", 2), ("u2", "2024-03-05", 3), ("u1", "2024-01-09", 3), ("u3", "2024-04-01", 4),
              ("u2", "2024-01-20", 4), (None, "2024-01-01", 5)]
    rows = [(f"e{i}", "SearchCreated", f"{at} 10:00:00", user, None, dt.datetime(2024, month, 28), None)
            for i, (user, at, month) in enumerate(events)]
    spark.createDataFrame(rows, RAW_SCHEMAS["backend_events"]).write.parquet(f"{root}/backend_events.parquet")
    finish, finished = Steps.finish, []

    def stop_after_two(self, step, path):
        if len(finished) == 2:
            raise KeyboardInterrupt
        finished.append(step)
        finish(self, step, path)

    with monkeypatch.context() as stopped:
        stopped.setattr(Steps, "finish", stop_after_two)
        with pytest.raises(KeyboardInterrupt):
            updates.retention_mart_updates(spark, root)
    month = lambda n: dt.date(2024, n, 1)
    expected = {(month(2), month(2), 2, 0, 0, 0), (month(3), month(1), 1, 1, 0, 0), (month(3), month(2), 1, 1, 0, 0),
                (month(4), month(1), 2, 2, 1, 0), (month(4), month(2), 0, 0, 0, 0), (month(4), month(4), 1, 0, 0, 0)}
    for _ in range(2):
        assert {tuple(r) for r in updates.retention_mart_updates(spark, root).collect()} == expected
    mart = marts.cohort_retention_mart(spark, root, as_of="2030-01-01")
    assert sorted(spark.table("retention_mart_to_date").drop("delivery_month").collect()) == sorted(mart.collect())


def test_retention_updates_read_new_events_once(spark, monkeypatch):
    root, read, event_times = new_folder(), [], updates.user_event_times

    def add(*events):
        rows = [("e", "SearchCreated", at, user, None, dt.datetime(2024, month, 28), None) for user, at, month in events]
        spark.createDataFrame(rows, RAW_SCHEMAS["backend_events"]).write.mode("append").parquet(f"{root}/backend_events.parquet")

    def run():
        read.clear()
        return {tuple(r) for r in updates.retention_mart_updates(spark, root).collect()}

    monkeypatch.setattr(updates, "user_event_times", lambda *a: read.append(event_times(*a)) or read[-1])
    # The third delivery has no usable event; rows come twice in the second.
    add(("u1", "2024-01-31 23:59:59", 1), ("u1", "2024-02-01 00:00:00", 2), ("u1", "2024-02-01 00:00:00", 2), (None, "2024-02-01 00:00:00", 2),
        ("u2", "soon", 3), (None, None, 3), ("", "2024-04-01 00:00:00", 4))
    month = lambda n: dt.date(2024, n, 1)
    expected = {(month(1), month(1), 1, 0, 0, 0), (month(2), month(1), 1, 1, 0, 0), (month(4), month(4), 1, 0, 0, 0)}
    assert run() == expected and len(read) == 1
    # A delivery that was taken stays as it was, also one without usable events.
    add(("u3", "2024-03-01 00:00:00", 3), ("u1", "2024-03-01 00:00:00", 5))
    assert run() == expected | {(month(5), month(1), 1, 1, 1, 0)}
    assert len(read) == 1 and {r.delivery_month for r in read[0].collect()} == {month(5)}
    assert run() == expected | {(month(5), month(1), 1, 1, 1, 0)} and not read


def test_exported_files_read_back_as_the_marts(spark):
    root = write_tables(spark)
    lines = marts.export_mart_files(spark, root, as_of="2025-04-10").collect()
    built = {"total_customers_mart": marts.total_customers_mart(spark, root), "acv_mart": marts.acv_mart(spark, root),
             "cohort_retention_mart": marts.cohort_retention_mart(spark, root, as_of="2025-04-10"),
             "funnel_conversion_mart": marts.funnel_conversion_mart(spark, root), "win_rate_trend_mart": marts.win_rate_trend_mart(spark, root)}
    for name, mart in built.items():
        mine = sorted((r for r in lines if r.mart_name == name), key=lambda r: r.line_number)
        assert [r.line_number for r in mine] == list(range(1, mart.count() + 1))
        rows = mart.orderBy(marts.MART_ORDER[name]) if name in marts.MART_ORDER else mart
        files = spark.table(f"{name}_file").inputFiles()
        assert len(files) == 1
        assert spark.read.schema(mart.schema).option("header", True).csv(files[0]).collect() == rows.collect()
        keys = [str(r[marts.MART_ORDER[name]]) for r in rows.collect()] if name in marts.MART_ORDER else [None]
        assert [r.sort_value for r in mine] == keys
        assert spark.table(f"{name}_file").count() == len(mine) + 1


def test_failed_export_leaves_the_earlier_files(spark):
    root = write_tables(spark)
    marts.export_mart_files(spark, root)
    before = spark.table("acv_mart_file").inputFiles()
    bad = new_folder()
    for name in ("companies", "backend_events"):
        os.symlink(f"{root}/{name}.parquet", f"{bad}/{name}.parquet")
    # Made-up corruption: an amount that is no number.
    inputs.raw(spark, root, "deals").withColumn("amount", F.lit("much")).write.parquet(f"{bad}/deals.parquet")
    with pytest.raises(Exception, match="non-numeric amount"):
        marts.export_mart_files(spark, bad)
    assert spark.table("acv_mart_file").inputFiles() == before


def test_shared_action_users_are_close_to_exact_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    takers = defaultdict(set)
    for r in inputs.user_events(spark, root, "event_name").select(F.trunc("event_at", "quarter").alias("q"), "event_name", "user_id").distinct().collect():
        takers[r.q, r.event_name].add(r.user_id)
    rows = updates.approx_shared_action_users(spark, root).collect()
    quarters = {q for q, name in takers if name in ACCEPTED_EVENT_NAMES}
    assert {(r.quarter, r.action_a, r.action_b) for r in rows} == {
        (q, a, b) for q in quarters for a, b in combinations(sorted(ACCEPTED_EVENT_NAMES), 2)} and len(rows) == 91 * len(quarters)
    for r in rows:
        a, b = takers[r.quarter, r.action_a], takers[r.quarter, r.action_b]
        margin = 0.05 * len(a | b) if len(a | b) >= 40 else 2
        assert abs(r.either_est - len(a | b)) <= margin and abs(r.both_est - len(a & b)) <= margin


def test_paths_equal_plain_search(spark):
    import random
    rng = random.Random(3)
    end, events = dt.datetime(2024, 12, 31), []
    for user in range(40):
        last = end - dt.timedelta(hours=rng.choice((0, 5, 720, 721, 2000)))
        for _ in range(rng.randint(1, 7)):
            events.append((f"u{user}", last - dt.timedelta(hours=rng.choice((0, 1, 1, 20, 167, 168, 300))), rng.choice("abc")))
        events.append((f"u{user}", last, rng.choice("abc")))
    events.append(("u_now", end, "a"))
    table = spark.createDataFrame(events * 2, "user_id string, event_at timestamp_ntz, event_name string")
    weeks = defaultdict(lambda: defaultdict(set))
    last = {u: max(at for v, at, _ in events if v == u) for u, _, _ in events}
    for user, at, name in events:
        if at > last[user] - dt.timedelta(hours=168):
            weeks[user][at].add(name)
    paths = defaultdict(lambda: [0, 0])
    for user, week in weeks.items():
        taken = {()}
        for at in sorted(week):
            taken |= {path + (name,) for path in taken for name in week[at]}
        for path in taken - {()}:
            paths[path][last[user] >= end - dt.timedelta(hours=720)] += 1
    left = sum(at < end - dt.timedelta(hours=720) for at in last.values())
    expected = {(" > ".join(p), len(p), n, n * 100 / left, m, m * 100 / (len(last) - left)) for p, (n, m) in paths.items() if n >= 0.1 * left}
    got = {tuple(r) for r in leaving.paths_before_leaving(leaving.last_weeks(table)).collect()}
    assert {g[:3] + g[4:5] for g in got} == {e[:3] + e[4:5] for e in expected} and max(e[1] for e in expected) >= 3
    assert all(abs(g[3] - 100 * g[2] / left) < 1e-9 and abs(g[5] - 100 * g[4] / (len(last) - left)) < 1e-9 for g in got)
    assert leaving.paths_before_leaving(leaving.last_weeks(table.where("user_id = 'u_now'"))).collect() == []


def test_path_rounds_join_short_rows(spark, monkeypatch):
    start, kept, store = dt.datetime(2024, 1, 1), [], leaving.stored
    monkeypatch.setattr(leaving, "stored", lambda df: kept.append(df.dtypes) or store(df))
    events = [(f"u{user}", start + dt.timedelta(hours=hour), name) for user in range(12) for hour, name in enumerate("aba")]
    events.append(("u_now", start + dt.timedelta(days=60), "a"))
    table = spark.createDataFrame(events, "user_id string, event_at timestamp_ntz, event_name string")
    paths = {r.path: r.left_users for r in leaving.paths_before_leaving(leaving.last_weeks(table)).collect()}
    assert paths == dict.fromkeys(["a", "b", "a > a", "a > b", "b > a", "a > b > a"], 12)
    joined = [dict(types) for types in kept if "following" in dict(types) or "moment" in dict(types)]
    assert joined and all(types["user"] == "bigint" and types["moment"] == "int" for types in joined)
    assert {types["following"] for types in joined if "following" in types} == {"array<int>"}


def test_no_paths_if_no_action_is_common(spark):
    start = dt.datetime(2024, 1, 1)
    events = [(f"u{user}", start, f"action {user}") for user in range(11)] + [("u_now", start + dt.timedelta(days=60), "a")]
    table = spark.createDataFrame(events, "user_id string, event_at timestamp_ntz, event_name string")
    assert leaving.paths_before_leaving(leaving.last_weeks(table)).collect() == []


def test_all_kinds_of_slips_in_names(spark):
    names = ["Acme", " acme ", "cme", "acm", "acmee", "amce", "caem", "ácme", "bcme", "a", "b", "ab", "ba", "", None, "aab", "abb"]
    rows = [(i, n, None, None, None, None, None) for i, n in enumerate(names)]
    got = {(r.name_a, r.name_b): (r.companies_a, r.companies_b) for r in company_records.misspelt_names(
        spark.createDataFrame(rows, RAW_SCHEMAS["companies"])).collect()}

    def slip(a, b):
        cut = lambda s: {s[:i] + s[i + 1:] for i in range(len(s))}
        swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        return b in cut(a) or a in cut(b) or b in swaps or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1

    different = sorted({n.strip().lower() for n in names if n})
    assert set(got) == {(a, b) for a, b in combinations(different, 2) if slip(a, b)}
    assert got["acme", "amce"] == (2, 1)


def test_merged_companies_take_their_records_along(spark):
    root = new_folder()
    companies = [(1, "Acme", None, "Dental", None, None, None), (2, "acme ", "www.a.example", None, "France", "1-10", None),
                 (3, "Other", "A.example", "Imaging", "Spain", None, None), (4, "Alone", None, None, None, None, None)]
    deal = lambda i, company, won, amount: tuple(
        {"deal_id": i, "hubspot_company_id": company, "is_closed_won": won, "amount": amount}.get(f.name) for f in RAW_SCHEMAS["deals"])
    deals = [deal(1, 1, True, "10"), deal(1, 1, True, "10"), deal(2, 3, True, None), deal(3, 2, None, "7"), deal(4, 9, True, "5"),
             deal(5, None, True, "5"), deal(6, 4, False, "1")]
    contacts = [(str(i), None, None, None, None, None, company, None) for i, company in enumerate((1, 2, 3, 9, None))]
    for name, rows in (("companies", companies), ("deals", deals), ("contacts", contacts)):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    got = {tuple(r) for r in updates.merge_duplicate_companies(spark, root).collect()}
    assert got == {(1, 3, "Acme", "www.a.example", "Dental", "France", "1-10", 3, 3, 2, 10.0),
                   (4, 1, "Alone", None, None, None, None, 1, 0, 0, None)}
    assert {tuple(r) for r in spark.table("merged_company_keys").collect()} == {(1, 1), (2, 1), (3, 1), (4, 4)}
    assert sorted(r[0] or 0 for r in spark.table("merged_deals").select("hubspot_company_id").collect()) == [0, 1, 1, 1, 1, 4, 9]
