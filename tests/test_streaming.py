"""Streaming jobs resume after a stop without loss or duplicates."""

import datetime as dt
import random
import uuid
from collections import defaultdict

import pytest

from mlyard.session import shared_dir
from mlyard.streaming import shots as shot_stream
from mlyard.streaming.ad_load import ad_load, follow_ad_load
from mlyard.streaming.common import StreamPaths, drain, read_stream, to_parquet

SCHEMA = ("shot_id bigint, channel_id int, aired_at timestamp, received_at timestamp, label double, "
          "idx array<int>, val array<double>")


def t(minutes):
    return dt.datetime(2026, 1, 5) + dt.timedelta(minutes=minutes)


def batch(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_ingest_resumes_and_keeps_first_copy(spark):
    base = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    source = f"{base}/source"
    # Shot rows made up for the test: a repeat, a late re-send and two malformed rows.
    first = [
        (1, 1, t(0), t(1), 1.0, [1, 2], [1.0, 2.0]),
        (2, None, t(0), t(2), -1.0, [3], [1.0]),
        (3, 2, t(0), t(3), 1.0, [2, 1], [1.0, 1.0]),  # malformed: descending
        (1, 1, t(0), t(1), 1.0, [1, 2], [1.0, 2.0]),  # delivered twice
    ]
    late = [
        (1, 1, t(0), t(5000), 1.0, [1, 2], [1.0, 2.0]),  # re-sent days later
        (4, 3, t(10), t(11), 1.0, [], []),
        (5, 3, t(10), t(12), 1.0, [4], []),  # malformed: lengths differ
    ]
    batch(spark, first, source)
    paths = StreamPaths.under(f"{base}/run")
    shot_stream.ingest_shots(spark, source, paths, max_files=1)
    assert spark.read.parquet(paths.output).count() == 2
    batch(spark, late, source)
    shot_stream.ingest_shots(spark, source, paths, max_files=1)
    out = {r["shot_id"]: r for r in spark.read.parquet(paths.output).collect()}
    assert sorted(out) == [1, 2, 4]
    assert out[1]["received_at"] == t(1) and out[1]["indices"] == [0, 1]
    assert out[2]["channel_id"] is None and out[4]["indices"] == []
    assert spark.read.parquet(paths.quarantine).count() == 2

    one_shot = StreamPaths.under(f"{base}/once")
    shot_stream.ingest_shots(spark, source, one_shot)
    again = sorted((r["shot_id"], r["received_at"]) for r in spark.read.parquet(one_shot.output).collect())
    assert again == sorted((k, r["received_at"]) for k, r in out.items())


def made_up_shots(seed, n):
    """Shots made up for the test, with copies that were received at other times and say other things."""
    rnd = random.Random(seed)
    moments = rnd.sample(range(100_000), n)  # no two rows arrive at the same moment
    return [
        (rnd.randint(1, n // 3), rnd.choice([1, 2, None, 99]), t(rnd.randint(0, 4000)), t(moments[i]), rnd.choice([1.0, -1.0]),
         *rnd.choice([([1, 5], [rnd.random() * 100, 1.0]), ([1], [0.0]), ([7], [3.0]), ([], []), ([2, 1], [1.0, 1.0])]))
        for i in range(n)
    ]


def earliest(rows):
    first = {}
    for r in sorted((r for r in rows if r[5] != [2, 1]), key=lambda r: r[3]):
        first.setdefault(r[0], r)
    return first


def daily_load(rows, offsets):
    days = defaultdict(lambda: [0, 0.0, 0.0])
    for _, channel, aired, _, label, idx, val in earliest(rows).values():
        frames = val[0] if idx[:1] == [1] else 0.0
        day = days[channel, (aired + dt.timedelta(minutes=offsets.get(channel, 0))).date()]
        day[:] = day[0] + 1, day[1] + frames, day[2] + frames * (label == 1.0)
    return {k: (n, pytest.approx(f), pytest.approx(a), pytest.approx(a / f) if f else None) for k, (n, f, a) in days.items()}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_files_out_of_order_give_the_earliest_copies_and_their_totals(spark, zone):
    base = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    rows = sorted(made_up_shots(3, 240), key=lambda r: r[3], reverse=True)  # the latest arrive first
    offsets = {1: 330, 2: -480}
    spark.conf.set("spark.sql.session.timeZone", "UTC")  # the rows are written as they stand above
    channels = spark.createDataFrame([(c, f"C{c}", m) for c, m in offsets.items()], "channel_id int, code string, utc_offset_minutes int")
    paths, revisions = StreamPaths.under(f"{base}/run"), f"{base}/revisions"
    try:
        for part in range(4):  # stopped and started again for every file
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            seen = rows[: (part + 1) * 60]
            batch(spark, rows[part * 60 : (part + 1) * 60], f"{base}/source")
            spark.conf.set("spark.sql.session.timeZone", zone)
            follow_ad_load(spark, f"{base}/source", channels, paths, revisions)
            got = ad_load(spark.read.parquet(revisions), channels).collect()
            assert {(r["channel_id"], r["local_date"]): tuple(r)[3:] for r in got} == daily_load(seen, offsets)
            assert all(r["code"] == (f"C{r['channel_id']}" if r["channel_id"] in offsets else None) for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    table = shot_stream.standing(spark.read.parquet(paths.output)).select(*shot_stream.OUT_COLUMNS).collect()
    want = {k: (*r[:5], [i - 1 for i in r[5]], r[6]) for k, r in earliest(rows).items()}
    assert len(table) == len(want) and {r["shot_id"]: tuple(r) for r in table} == want
    assert spark.read.parquet(paths.quarantine).count() == sum(r[5] == [2, 1] for r in rows)


def test_no_shots_give_no_totals(spark):
    base = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    batch(spark, [], f"{base}/source")
    channels = spark.createDataFrame([(1, "C1", 0)], "channel_id int, code string, utc_offset_minutes int")
    revisions = follow_ad_load(spark, f"{base}/source", channels, StreamPaths.under(f"{base}/run"), f"{base}/revisions")
    assert ad_load(spark.read.parquet(revisions), channels).collect() == []


def test_many_shots_share_few_state_entries(spark, monkeypatch):
    monkeypatch.setattr(shot_stream, "GROUPS", 3, raising=False)
    base = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    # Made up for the test: forty shots, each then found in a copy received a minute earlier, half of them re-sent later.
    files = [[(i, 1, t(0), t(at), 1.0, [1], [float(i)]) for i in range(0, 40, step)] for at, step in ((9, 1), (8, 1), (10, 2))]
    for rows in files:
        batch(spark, rows, f"{base}/source")
        query = to_parquet(shot_stream.first_copies(read_stream(spark, f"{base}/source", SCHEMA)), f"{base}/log", base, "log")
        drain(query)
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    log = spark.read.parquet(f"{base}/log")
    assert log.count() == 80
    assert sorted((r["shot_id"], r["received_at"], r["frames"]) for r in shot_stream.standing(log).collect()) == [(i, t(8), float(i)) for i in range(40)]
