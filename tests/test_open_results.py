"""Jobs whose result no SQL states exactly: checked against brute force or their bounds."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pandas as pd

from tidemark.operators.relations import materialize_view as store_view
from tidemark.plans import event_metrics, incremental_jobs
from tidemark.plans.project import EventProject
from tidemark.sources import EVENT_LOG_SCHEMA


def _events(folder):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/event_log.parquet')").df()


def test_purchase_properties_match_python_json(spark, odd):
    got = {(r.event_id, r.item_id, r.price, r.quantity, r.currency)
           for r in event_metrics.purchase_properties_extract(spark, odd).collect()}
    want = set()
    for row in _events(odd).itertuples():
        if row.event_type != "purchase":
            continue
        try:
            obj = json.loads(row.event_properties) if row.event_properties is not None else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        item = obj.get("item_id") if isinstance(obj.get("item_id"), str) else None
        price = obj.get("price")
        price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
        qty = obj.get("quantity")
        qty = qty if isinstance(qty, int) and not isinstance(qty, bool) and abs(qty) < 2**63 else None
        cur = obj.get("currency") if isinstance(obj.get("currency"), str) else None
        eid = None if pd.isna(row.event_id) else int(row.event_id)
        want.add((eid, item, price, qty, cur))
    assert got == want


def test_approx_daily_users_within_bounds(spark, sf001):
    exact = {r.event_date: (r.users, r.events) for r in event_metrics.daily_active_users(spark, sf001).collect()}
    approx = event_metrics.approx_daily_active_users(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        users, events = exact[r.event_date]
        assert r.events == events
        assert abs(r.users_estimate - users) <= (2 if users < 40 else 0.05 * users)


def test_upload_lag_quantiles_within_rank_tolerance(spark, odd):
    df = _events(odd)
    df = df[df.event_time.notna()]
    lag = (df.server_upload_time - df.event_time).dt.total_seconds()
    groups = {}
    for platform, value in zip(df.platform, lag):
        groups.setdefault(None if pd.isna(platform) else platform, []).append(value)
    for r in event_metrics.approx_upload_lag_quantiles(spark, odd).collect():
        values = sorted(groups[r.platform])
        n = len(values)
        assert r.n_rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got <= hi


def test_sample_is_bounded_and_repeatable(spark, sf001):
    n = _events(sf001).shape[0]
    a = event_metrics.sample_events_fraction(spark, sf001, seed=3)
    b = event_metrics.sample_events_fraction(spark, sf001, seed=3)
    got = a.count()
    assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def _brute_replay(feed):
    """One merge per upload date in plain Python: the expected result of the replay job."""
    table, mark = None, None
    for day in sorted({u.date() for _, _, u in feed}):
        loaded = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0))
        batch = [(k, t) for k, t, u in feed if u.date() == day]
        if table is None:
            table = [(k, t, loaded) for k, t in batch]
        else:
            batch = [(k, t) for k, t in batch if mark is None or (t is not None and t > mark)]
            keys = {k for k, _ in batch if k is not None}
            matched = {k for k, _, _ in table if k in keys}
            by_key = {k: (k, t) for k, t in batch if k in matched}
            table = ([(k, t, l) for k, t, l in table if k not in keys]
                     + [(by_key[k][0], by_key[k][1], loaded) for k, _, _ in table if k in keys]
                     + [(k, t, loaded) for k, t in batch if k not in matched])
        times = [t for _, t, _ in table if t is not None]
        mark = max(times) if times else None
    return sorted(table, key=repr)


def test_replay_matches_one_merge_per_day(spark, ws):
    base = dt.datetime(2024, 1, 1, 9)
    # Made-up feed over four upload days: resends, a late row, a NULL time and a NULL id.
    feed = [
        (1, base, base), (2, base + dt.timedelta(hours=1), base + dt.timedelta(hours=1)),
        (3, base + dt.timedelta(days=1), base + dt.timedelta(days=1)),
        (1, base + dt.timedelta(days=1, hours=2), base + dt.timedelta(days=1, hours=3)),
        (4, base - dt.timedelta(days=3), base + dt.timedelta(days=2)),
        (5, None, base + dt.timedelta(days=2)),
        (None, base + dt.timedelta(days=3), base + dt.timedelta(days=3)),
        (2, base + dt.timedelta(days=3, hours=1), base + dt.timedelta(days=3, hours=2)),
    ]
    rows = [(k, "t", 1, t, "{}", "Web", "d", 1, "DE", None, None, u) for k, t, u in feed]
    df = spark.createDataFrame(rows, EVENT_LOG_SCHEMA)
    project = EventProject(spark, "/nonexistent", workspace=ws)
    got = incremental_jobs.replay_by_upload_day(project, df)
    ours = sorted(((r.event_id, r.event_time, r.loaded_at.replace(tzinfo=None)) for r in got.collect()), key=repr)
    assert ours == _brute_replay(feed)


def test_sample_does_not_depend_on_scan_splits(spark, sf001):
    def ids():
        return sorted(r.event_id for r in event_metrics.sample_events_fraction(spark, sf001, fraction=0.2).collect())

    whole, before = ids(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert ids() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_views_follow_files_added_to_their_source(spark, ws, sf001):
    folder = ws.folder("sources")
    events = spark.read.parquet(f"{sf001}/event_log.parquet")
    events.write.parquet(f"{folder}/event_log.parquet")
    project = EventProject(spark, folder, workspace=ws)
    store_view(spark, ws.table("all_events"), f"SELECT * FROM {project.source_files('event_log')}")
    before = spark.table(ws.table("all_events")).count()
    events.write.mode("append").parquet(f"{folder}/event_log.parquet")
    assert spark.table(ws.table("all_events")).count() == 2 * before
