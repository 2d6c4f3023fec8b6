import time
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderscope.operators import feed_ops
from orderscope.operators.reports import category_units
from orderscope.plans import streams
from orderscope.session import scratch_dir
from orderscope.sources import feed
from orderscope.sources.tables import order_feed_lines
from orderscope.streaming import feed_stream


@pytest.fixture(scope="module")
def landing(spark, tables_dir_01):
    """The feed split into one Parquet file per landed file, written in
    arrival order, as files land in a landing folder."""
    path = scratch_dir(spark, "landing")
    lines = order_feed_lines(spark, tables_dir_01)
    files = sorted({(r.received_at, r.file_name) for r in lines.select("received_at", "file_name").distinct().collect()})
    for i, (_, name) in enumerate(files):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{path}/f{i:05d}")
        time.sleep(0.05)
    return path + "/*"


@pytest.fixture(scope="module")
def reversed_landing(spark, tables_dir_01):
    """The same files landing in reverse arrival order, each in two Parquet files
    that other files come between."""
    path = scratch_dir(spark, "landing-reversed")
    lines = order_feed_lines(spark, tables_dir_01)
    files = sorted({(r.received_at, r.file_name) for r in lines.select("received_at", "file_name").distinct().collect()}, reverse=True)
    for half in (0, 1):
        for i, (_, name) in enumerate(files):
            lines.where((F.col("file_name") == name) & (F.col("line_no") % 2 == half)).coalesce(1).write.parquet(f"{path}/h{half}f{i:05d}")
            time.sleep(0.05)
    return path + "/*"


@pytest.mark.parametrize("per_trigger", [3, 100])
def test_batching_and_landing_order_make_no_difference(spark, tables_dir_01, reversed_landing, per_trigger):
    test_first_versions(spark, tables_dir_01, reversed_landing, per_trigger)
    test_hourly_units(spark, tables_dir_01, reversed_landing, per_trigger)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _valid(spark, tables_dir):
    return feed.load_order_feed(order_feed_lines(spark, tables_dir))


@pytest.mark.parametrize("per_trigger", [1, 2, None])
def test_category_totals(spark, tables_dir_01, landing, per_trigger):
    out = scratch_dir(spark, "stream-cat")
    feed_stream.run_category_totals(spark, landing, out, ["enya"], per_trigger)
    want = _rows(category_units(_valid(spark, tables_dir_01), ["enya"]))
    assert _rows(feed_stream.read_category_totals(spark, out)) == want
    # A restart finds nothing new and changes nothing.
    feed_stream.run_category_totals(spark, landing, out, ["enya"], per_trigger)
    assert _rows(feed_stream.read_category_totals(spark, out)) == want


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_first_versions(spark, tables_dir_01, landing, per_trigger):
    out = scratch_dir(spark, "stream-dedup")
    feed_stream.run_first_versions(spark, landing, out, per_trigger)
    got = {r.order_id: r for r in feed_stream.read_first_versions(spark, out).collect()}
    want = {}
    for r in _valid(spark, tables_dir_01).collect():
        k = (r.received_at, r.file_name, r.line_no)
        if r.order_id not in want or k < want[r.order_id][0]:
            want[r.order_id] = (k, r)
    assert set(got) == set(want)
    for oid, (_, r) in want.items():
        assert tuple(got[oid]) == tuple(r[c] for c in got[oid].__fields__)
    assert len(got) == feed_stream.read_first_versions(spark, out).count()
    # A restart over the same files emits nothing new.
    feed_stream.run_first_versions(spark, landing, out, per_trigger)
    assert feed_stream.read_first_versions(spark, out).count() == len(got)


def _not_late(spark, tables_dir):
    parsed = feed.parse_feed_lines(order_feed_lines(spark, tables_dir))
    late = feed_ops.late_feed_rows(parsed).select("file_name", "line_no")
    return feed.valid_feed_rows(parsed).where(F.col("datetime").isNotNull()).join(late, ["file_name", "line_no"], "left_anti")


@pytest.mark.parametrize("per_trigger", [1, 2])
def test_hourly_units(spark, tables_dir_01, landing, per_trigger):
    out = scratch_dir(spark, "stream-hourly")
    feed_stream.run_hourly_category_units(spark, landing, out, 24, per_trigger)
    want = defaultdict(lambda: [0, 0])
    for r in _not_late(spark, tables_dir_01).where("product_category is not null").collect():
        k = (r.datetime.replace(minute=0, second=0, microsecond=0), r.product_category)
        want[k][0] += r.qty
        want[k][1] += 1
    got = {(r.window_start, r.product_category): [r.units, r.orders] for r in feed_stream.read_hourly_category_units(spark, out).collect()}
    assert got == dict(want)


def test_failure_spikes(spark, tables_dir_01, landing):
    out = scratch_dir(spark, "stream-fail")
    feed_stream.run_hourly_failures(spark, landing, out, 24, 2)
    want = defaultdict(lambda: [0, 0])
    for r in _not_late(spark, tables_dir_01).where("website is not null and txn_success in ('Y', 'N')").collect():
        k = (r.website, r.datetime.replace(minute=0, second=0, microsecond=0))
        want[k][0] += 1
        want[k][1] += r.txn_success == "N"
    want = {k: v for k, v in want.items() if v[0] >= 10 and v[1] / v[0] >= 0.5}
    got = {(r.website, r.window_start): [r.attempts, r.failures] for r in feed_stream.read_failure_spikes(spark, out).collect()}
    assert got == want


def test_jobs_over_table(spark, tables_dir_01):
    got = _rows(streams.streaming_category_units(spark, tables_dir_01))
    assert got == _rows(category_units(_valid(spark, tables_dir_01), ["enya"]))
    assert streams.streaming_order_dedup(spark, tables_dir_01).count() == _valid(spark, tables_dir_01).select("order_id").distinct().count()


def test_failure_alerts_emitted_as_windows_close(spark, tables_dir_01, landing):
    out = scratch_dir(spark, "stream-alerts")
    feed_stream.run_hourly_failures(spark, landing, out, 24, 1, min_attempts=2, threshold=0.5)
    alerts = feed_stream.read_failure_alerts(spark, out).collect()
    final = {(r.website, r.window_start) for r in feed_stream.failure_spikes(feed_stream.read_hourly_totals(spark, out), 2, 0.5).collect()}
    keys = [(r.website, r.window_start) for r in alerts]
    # Each alert names a spiking window once, and only windows the watermark has passed.
    assert len(keys) == len(set(keys))
    assert set(keys) <= final
    assert alerts


def test_category_totals_from_raw_csv_landing(spark, tables_dir_01):
    from orderscope.sources.landing import read_landed_files

    # The order table written as raw CSV files into a landing folder.
    folder = scratch_dir(spark, "csv-landing")
    from orderscope.sources.csv_io import order_csv_lines
    from orderscope.sources.tables import order_records

    order_csv_lines(order_records(spark, tables_dir_01)).repartition(3).write.text(folder)
    out = scratch_dir(spark, "stream-csv")
    feed_stream.run_category_totals(spark, "csv:" + folder, out, ["enya"], None)
    got = _rows(feed_stream.read_category_totals(spark, out))
    want = _rows(category_units(feed.load_order_feed(read_landed_files(spark, folder, "part-*")), ["enya"]))
    assert got == want
    assert got == _rows(category_units(order_records(spark, tables_dir_01), ["enya"]))


def _sessions_by_hand(spark, tables_dir):
    late = {(r.file_name, r.line_no) for r in feed_ops.late_feed_rows(feed.parse_feed_lines(order_feed_lines(spark, tables_dir))).collect()}
    first = {}
    for r in sorted(_valid(spark, tables_dir).collect(), key=lambda r: (r.received_at, r.file_name, r.line_no)):
        first.setdefault(r.order_id, r)
    orders = [r for r in first.values() if (r.file_name, r.line_no) not in late and r.datetime and r.customer_id not in (None, -1)]
    sessions = []
    for r in sorted(orders, key=lambda r: (r.customer_id, r.datetime)):
        if not sessions or sessions[-1][0] != r.customer_id or r.datetime - sessions[-1][2] > timedelta(minutes=30):
            sessions.append([r.customer_id, r.datetime, r.datetime, 0, 0, 0, 0.0])
        s = sessions[-1]
        s[2] = r.datetime
        s[3] += 1
        s[4] += r.txn_success == "Y"
        if r.txn_success == "N":
            s[5] += 1
            s[6] += (r.qty or 0) * (r.product_price or 0)
    return [(*s[:6], pytest.approx(s[6])) for s in sessions]


@pytest.mark.parametrize(("files", "per_trigger"), [("landing", 2), ("reversed_landing", 5)])
def test_customer_sessions(spark, tables_dir_01, files, per_trigger, request):
    out = scratch_dir(spark, "stream-sessions")
    feed_stream.run_customer_sessions(spark, request.getfixturevalue(files), out, files_per_trigger=per_trigger)
    want = _sessions_by_hand(spark, tables_dir_01)
    assert _by_start(feed_stream.read_customer_sessions(spark, out)) == want
    if files == "landing":
        # Files that land in order leave nothing to revise: each session is closed once or still open.
        published = feed_stream.read_closed_sessions(spark, out).union(feed_stream.read_live_sessions(spark, out))
        assert _by_start(published) == want
        assert not feed_stream.read_closed_sessions(spark, out).isEmpty()


def _by_start(sessions):
    return sorted((tuple(r) for r in sessions.collect()), key=lambda r: r[:2])


def test_session_gap_of_exactly_thirty_minutes(spark):
    # Orders made up for the test, as (file, minute, customer, price, payment).
    start = datetime(2022, 5, 1, 12)
    orders = [("a", 0, 1, 5.0, "N"), ("a", 30, 1, 2.0, "Y"), ("b", 30, 1, 3.0, "N"), ("b", 61, 1, 1.0, "N"), ("b", 61, -1, 1.0, "N")]
    rows = [
        (i, c, start + timedelta(minutes=m), 2, p, t, start + timedelta(days=1, hours=ord(f)), f, i) for i, (f, m, c, p, t) in enumerate(orders)
    ]
    schema = "order_id long, customer_id long, datetime timestamp_ntz, qty int, product_price double, txn_success string, received_at timestamp_ntz, file_name string, line_no long"
    found = feed_stream._payment_sessions(spark.createDataFrame(rows, schema), 30)
    at = [start + timedelta(minutes=m) for m in (0, 30, 61)]
    assert _by_start(found) == [(1, at[0], at[1], 3, 1, 2, 16.0), (1, at[2], at[2], 1, 0, 1, 2.0)]
