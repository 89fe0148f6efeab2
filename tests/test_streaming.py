"""Streaming jobs on small landed batches: per-interval vs running counts, restarts, replays."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import functions as F
from tallyflow.streaming import jobs

T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)


class Landing:
    """A folder where each ``land`` call drops one new Parquet file, read as a stream."""

    def __init__(self, spark, scratch, schema):
        self.spark, self.schema = spark, schema
        self.root = os.path.join(scratch, "land-" + uuid.uuid4().hex[:8])
        self.checkpoint = self.root + "-checkpoint"
        self.n = 0

    def land(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(f"{self.root}/f{self.n:04d}")
        self.n += 1

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(f"{self.root}/*")


def _topic_rows(values, start=0):
    return [(None, v.encode(), "t", 0, start + i, T0 + datetime.timedelta(seconds=start + i)) for i, v in enumerate(values)]


TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


SEARCH_SCHEMA = "line_id bigint, arrived_at timestamp, line string"


def _search(i, seconds, word):
    return (i, T0 + datetime.timedelta(seconds=seconds), f"2026-03-01\tu{i}\t{word}\tbeijing\tandroid\t1.0")


def test_sliding_windows(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    land.land([_search(1, 1, "a"), _search(2, 5, "b")])
    land.land([_search(3, 12, "a")])
    out = os.path.join(scratch, "sliding-" + uuid.uuid4().hex[:6])
    jobs.start_sliding_counts(land.stream(), out, land.checkpoint).awaitTermination()
    got = {}
    for r in jobs.sliding_counts_result(spark, out).collect():
        end = int((r.window_end - T0).total_seconds())
        got.setdefault(end, {})[r.word] = r["count"]
    assert got[10] == {"a": 1, "b": 1}
    assert all(got[e] == {"a": 2, "b": 1} for e in (20, 30, 40, 50, 60))
    assert got[70] == {"a": 1}
    assert sum(sum(v.values()) for v in got.values()) == 6 * 3


def test_window_top_emits_closed_windows_once(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    land.land([_search(1, 1, "a"), _search(2, 2, "b"), _search(3, 3, "b"), _search(4, 4, "c"), _search(5, 5, "d")])
    # Made-up later searches that move event time past the first windows.
    land.land([_search(6, 500, "z")])
    land.land([_search(7, 1000, "z")])
    out = os.path.join(scratch, "top-" + uuid.uuid4().hex[:6])
    jobs.start_window_top(land.stream(), out, land.checkpoint).awaitTermination()
    rows = jobs.window_top_result(spark, out).where(F.col("window_end") <= T0 + datetime.timedelta(seconds=60)).collect()
    first = sorted((r.rank, r.word, r["count"]) for r in rows if r.window_end == T0 + datetime.timedelta(seconds=10))
    assert first == [(1, "b", 2), (2, "a", 1), (3, "c", 1)]
    keys = [(r.window_start, r.rank) for r in rows]
    assert len(keys) == len(set(keys))


CLICK_SCHEMA = "click_id bigint, arrived_at timestamp, line string"


def test_click_stream_filter_and_fold(spark, scratch):
    land = Landing(spark, scratch, CLICK_SCHEMA)
    land.land([(1, T0, "2026-03-01 tom ad1"), (2, T0, "2026-03-01 ann ad1"), (3, T0, "2026-03-01")])
    land.land([(4, T0 + datetime.timedelta(hours=1), "2026-03-01 bo ad2"), (4, T0 + datetime.timedelta(hours=1), "2026-03-01 bo ad2")])
    blocklist = spark.createDataFrame(
        [("tom", True, T0), ("ann", False, T0), ("ann", None, T0)], "user_name string, blocked boolean, updated_at timestamp"
    )
    out = os.path.join(scratch, "clicks-" + uuid.uuid4().hex[:6])
    bad = os.path.join(scratch, "clicks-bad-" + uuid.uuid4().hex[:6])
    jobs.start_click_filter(land.stream(), lambda: blocklist, out, bad, land.checkpoint + "f").awaitTermination()
    assert sorted(r.click_id for r in jobs.click_filter_result(spark, out).collect()) == [2, 4, 4]
    assert [r.click_id for r in spark.read.parquet(bad).collect()] == [3]
    state_out = os.path.join(scratch, "state-" + uuid.uuid4().hex[:6])
    jobs.start_user_click_state(land.stream(), state_out, land.checkpoint + "s").awaitTermination()
    state = {r.user_name: (r.clicks, r.first_at, r.last_at) for r in jobs.user_click_state_result(spark, state_out).collect()}
    assert state["bo"] == (2, T0 + datetime.timedelta(hours=1), T0 + datetime.timedelta(hours=1))
    assert state["tom"] == (1, T0, T0)
    assert "" not in state and len(state) == 3


def test_click_filter_obeys_a_rewritten_blocklist(spark, scratch):
    land = Landing(spark, scratch, CLICK_SCHEMA)
    folder = os.path.join(scratch, "blocklist-" + uuid.uuid4().hex[:6])
    out = os.path.join(scratch, "clicks-" + uuid.uuid4().hex[:6])

    def block(name):
        listing = spark.createDataFrame([(name, True)], "user_name string, blocked boolean")
        listing.write.mode("overwrite").parquet(folder)

    def count():
        return spark.read.parquet(out).count() if os.path.exists(out) else 0

    block("tom")
    # Made-up clicks for the test.
    land.land([(1, T0, "2026-03-01 tom ad1"), (2, T0, "2026-03-01 ann ad1")])
    query = jobs.start_click_filter(
        land.stream(), lambda: spark.read.parquet(folder), out, out + "-bad", land.checkpoint, trigger="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert count() == 1
        block("ann")
        land.land([(3, T0, "2026-03-01 tom ad1"), (4, T0, "2026-03-01 ann ad1")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.click_id for r in jobs.click_filter_result(spark, out).collect()) == [2, 3]


def test_ingest_never_duplicates_a_delivery(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    # Made-up searches for the test: a malformed line and a repeated delivery.
    land.land([_search(1, 1, "a"), _search(2, 2, "b"), (3, T0, "bad line")])
    land.land([_search(2, 2, "b"), _search(4, 4, "c")])
    target = os.path.join(scratch, "ingest-" + uuid.uuid4().hex[:6])
    bad = target + "-bad"
    jobs.start_search_ingest(land.stream(), target, bad, land.checkpoint).awaitTermination()
    land.land([_search(1, 1, "a")])
    jobs.start_search_ingest(land.stream(), target, bad, land.checkpoint).awaitTermination()
    ids = sorted(r.line_id for r in jobs.ingest_result(spark, target).collect())
    assert ids == [1, 2, 4]
    assert [r.line_id for r in spark.read.parquet(bad).collect()] == [3]


def test_hourly_counts_take_repeats_and_late_rows_in_later_batches(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    land.land([_search(1, 10, "a"), _search(2, 20, "a"), _search(3, 3700, "b")])
    # A made-up repeated delivery of line 2 arriving in a later batch.
    land.land([_search(2, 20, "a"), _search(4, 3800, "a"), _search(5, 90_000, "c")])
    land.land([_search(6, 30, "b")])
    out = os.path.join(scratch, "hourly-" + uuid.uuid4().hex[:6])
    jobs.start_hourly_counts(land.stream(), out, land.checkpoint).awaitTermination()
    got = {(int((r.window_start - T0).total_seconds() // 3600), r.word): r["count"]
           for r in jobs.hourly_counts_result(spark, out).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (1, "a"): 1, (25, "c"): 1}


def test_window_top_counts_a_search_that_arrives_after_its_windows_ended(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    land.land([_search(1, 5, "a"), _search(2, 6, "b"), _search(3, 7, "b")])
    land.land([_search(4, 5000, "z")])
    # Made-up late searches: their windows ended long before they arrive.
    land.land([_search(5, 5, "a"), _search(6, 6, "a")])
    out = os.path.join(scratch, "late-top-" + uuid.uuid4().hex[:6])
    jobs.start_window_top(land.stream(), out, land.checkpoint).awaitTermination()
    for n, ranks in ((1, [(1, "a", 3)]), (None, [(1, "a", 3), (2, "b", 2)])):
        rows = jobs.window_top_result(spark, out, n).where(F.col("window_start") == T0).orderBy("rank").collect()
        assert [(r["rank"], r["word"], r["count"]) for r in rows] == ranks


def test_file_interval_counts_emitted_once_with_watermark(spark, scratch):
    from tallyflow.streaming.sinks import read_changelog

    land = Landing(spark, scratch, "file_path string, modified_at timestamp, content string")
    # Made-up files for the test, landing in time order; the last two move event time on.
    land.land([("/a", T0 + datetime.timedelta(seconds=1), "x y\nx")])
    land.land([("/b", T0 + datetime.timedelta(seconds=1.5), "y"), ("/c", T0 + datetime.timedelta(seconds=3), "x")])
    land.land([("/d", T0 + datetime.timedelta(seconds=100), "z")])
    land.land([("/e", T0 + datetime.timedelta(seconds=200), "z")])
    out = os.path.join(scratch, "intervals-" + uuid.uuid4().hex[:6])
    jobs.start_file_word_counts(land.stream(), out, land.checkpoint, watermark="0 seconds").awaitTermination()
    rows = read_changelog(spark, out, jobs.INTERVAL_COUNTS_SCHEMA).collect()
    keys = [(r.interval_start, r.word) for r in rows]
    assert len(keys) == len(set(keys))
    got = {(int((r.interval_start - T0).total_seconds()), r.word): r["count"] for r in rows if r.word != "z"}
    assert got == {(0, "x"): 2, (0, "y"): 2, (2, "x"): 1}


def test_late_row_still_counts_without_watermark(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    land.land([_search(1, 100, "a"), _search(2, 500, "b")])
    # A made-up search that arrives in a later batch but belongs to an early window.
    land.land([_search(3, 101, "a")])
    out = os.path.join(scratch, "late-" + uuid.uuid4().hex[:6])
    jobs.start_sliding_counts(land.stream(), out, land.checkpoint).awaitTermination()
    got = {(int((r.window_start - T0).total_seconds()), r.word): r["count"] for r in jobs.sliding_counts_result(spark, out).collect()}
    assert got[(90, "a")] == 2 and got[(100, "a")] == 2 and got[(50, "a")] == 2
    assert sum(got.values()) == 6 * 3


def test_ad_hourly_reach_counts_distinct_users(spark, scratch):
    land = Landing(spark, scratch, CLICK_SCHEMA)
    hour = datetime.timedelta(hours=1)
    # Made-up clicks for the test: a repeat user, an upper-cased name, a second hour, bad lines.
    land.land([(1, T0, "2026-03-01 tom ad1"), (2, T0, "2026-03-01 ann ad1"), (3, T0, "2026-03-01 tom ad1")])
    land.land([(4, T0, "2026-03-01 TOM ad1"), (5, T0 + hour, "2026-03-01 tom ad1"), (6, T0, "2026-03-01  bo ad1"),
               (7, T0, "2026-03-01 bo adx")])
    out = os.path.join(scratch, "reach-" + uuid.uuid4().hex[:6])
    jobs.start_ad_hourly_reach(land.stream(), out, land.checkpoint).awaitTermination()
    got = {(int((r.hour_start - T0).total_seconds() // 3600), r.ad_id): r.reach_estimate
           for r in jobs.ad_hourly_reach_result(spark, out).collect()}
    assert got == {(0, "ad1"): 3.0, (1, "ad1"): 1.0}


def test_a_late_search_leads_to_a_second_ranking_of_its_windows(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    out = os.path.join(scratch, "rankings-" + uuid.uuid4().hex[:6])

    def rankings():
        rows = spark.read.parquet(f"{out}/rankings").where(F.col("window_start") == T0).collect()
        return sorted((r["batch_id"], r["rank"], r["word"], r["count"]) for r in rows)

    # Made-up searches: the second batch closes the first windows, the third comes late, the fourth changes others.
    batches = [[_search(1, 5, "a"), _search(2, 6, "b"), _search(3, 7, "b")], [_search(4, 500, "z")], [_search(5, 8, "a"), _search(6, 8, "a")], [_search(7, 900, "z")]]
    first = [(1, 1, "b", 2), (1, 2, "a", 1)]
    wanted = [first, first + [(2, 1, "a", 3), (2, 2, "b", 2)], first + [(2, 1, "a", 3), (2, 2, "b", 2)]]
    for at, rows in enumerate(batches):
        land.land(rows)
        jobs.start_window_top(land.stream(), out, land.checkpoint).awaitTermination()
        if at:
            assert rankings() == wanted[at - 1]
    latest = jobs.window_top_result(spark, out).where(F.col("window_start") == T0)
    assert sorted((r["rank"], r["word"], r["count"]) for r in latest.collect()) == [(1, "a", 3), (2, "b", 2)]


def test_windows_are_ranked_in_more_tasks_the_more_words_they_hold(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "WINDOW_ROWS", 100, raising=False)
    rank, seen = jobs.ops.rank_windows, []

    def watched(counts, n):
        held = counts.where(F.col("window_start") == T0).groupBy(F.spark_partition_id()).count().collect()
        seen.append((counts.rdd.getNumPartitions(), max([r["count"] for r in held], default=0)))
        return rank(counts, n)

    monkeypatch.setattr(jobs.ops, "rank_windows", watched)
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    # Made-up searches: 600 words in one pane, which is in six windows, and one later search that closes these.
    land.land([_search(k, 5, f"w{k:03d}") for k in range(600)] + [_search(600, 500, "z")])
    land.land([_search(601, 5, "w007")])
    out = os.path.join(scratch, "wide-top-" + uuid.uuid4().hex[:6])
    jobs.start_window_top(land.stream(), out, land.checkpoint).awaitTermination()
    assert all(parts >= 36 and held < 60 for parts, held in seen) and len(seen) == 2
    rows = jobs.window_top_result(spark, out).where(F.col("window_start") == T0).orderBy("rank").collect()
    assert [(r["word"], r["count"]) for r in rows] == [("w007", 2), ("w000", 1), ("w001", 1)]


def test_latest_rows_are_read_from_the_last_snapshot_and_the_batches_after_it(spark, scratch):
    from tallyflow.streaming.sinks import LatestRows

    path = os.path.join(scratch, "latest-" + uuid.uuid4().hex[:6])
    table = LatestRows("word string, count bigint", ("word",), every=5)
    write = table.writer(path)
    for batch in range(13):
        write(spark.createDataFrame([("all", batch), (f"w{batch % 4}", batch)], "word string, count bigint"), batch)
    want = {"all": 12, "w0": 12, "w1": 9, "w2": 10, "w3": 11}
    assert {r["word"]: r["count"] for r in table.read(spark, path).collect()} == want
    read = {f.split("/")[-3 if "_snapshots" in f else -2] + "/" + f.split("/")[-2] for f in table.read(spark, path).inputFiles()}
    assert read == {"_snapshots/9", "batch_id=10/batch_id=10", "batch_id=11/batch_id=11", "batch_id=12/batch_id=12"}
    # A snapshot that was not finished does not count, and a batch that runs again replaces its rows.
    os.remove(f"{path}/_snapshots/9/_SUCCESS")
    assert {r["word"]: r["count"] for r in table.read(spark, path).collect()} == want
    write(spark.createDataFrame([("all", 13)], "word string, count bigint"), 12)
    assert {r["word"]: r["count"] for r in table.read(spark, path).collect()} == {**want, "all": 13, "w0": 8}


def test_panes_are_brought_together_before_they_are_repeated_for_each_window(spark, scratch, monkeypatch):
    rank, plans = jobs.ops.rank_windows, []

    def watched(counts, n):
        plans.append(counts._jdf.queryExecution().executedPlan().toString())
        return rank(counts, n)

    monkeypatch.setattr(jobs.ops, "rank_windows", watched)
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    # Made-up searches around every tenth minute, in any order, and a much later one that closes their windows.
    times = [at + k for at in (-600, 0, 600, 1200) for k in (-61, -59, -15, -5, 0, 5, 25, 59)]
    rows = [_search(i, at, f"w{i * 7 % 5}") for i, at in enumerate(times * 3)]
    land.land(rows[::2] + [_search(999, 90_000, "z")])
    land.land(rows[1::2])
    out = os.path.join(scratch, "edges-top-" + uuid.uuid4().hex[:6])
    jobs.start_window_top(land.stream(), out, land.checkpoint).awaitTermination()
    assert len(plans) == 2 and all(plan.index("Generate explode") < plan.index("Exchange") for plan in plans)
    counts: dict = {}
    for _, at, line in rows:
        seconds = int((at - T0).total_seconds()) // 10 * 10
        for start in range(seconds - 50, seconds + 1, 10):
            own = counts.setdefault(start, {})
            own[line.split("\t")[2]] = own.get(line.split("\t")[2], 0) + 1
    wanted = {
        (start, k, word, count)
        for start, own in counts.items()
        for k, (word, count) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:3], 1)
    }
    got = jobs.window_top_result(spark, out).where("word <> 'z'").collect()
    assert {(int((r["window_start"] - T0).total_seconds()), r["rank"], r["word"], r["count"]) for r in got} == wanted
    assert len(got) == len(wanted)


def test_batch_transform_stores_the_result_of_every_batch(spark, scratch):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    land.land([_search(1, 1, "a"), _search(2, 2, "b"), _search(3, 3, "b")])
    land.land([_search(4, 4, "c")])
    out = os.path.join(scratch, "transform-" + uuid.uuid4().hex[:6])

    def most_searched(batch):
        return jobs.search_words(batch).groupBy("word").count().orderBy(F.desc("count")).limit(1)

    jobs.start_batch_transform(land.stream(), most_searched, out, land.checkpoint).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert sorted((r["batch_id"], r["word"], r["count"]) for r in rows) == [(0, "b", 2), (1, "c", 1)]


def test_console_preview_prints_and_keeps_the_first_rows_of_every_batch(spark, scratch, capfd):
    land = Landing(spark, scratch, SEARCH_SCHEMA)
    land.land([_search(i, i, "a") for i in range(5)])
    land.land([_search(9, 9, "last")])
    out = os.path.join(scratch, "preview-" + uuid.uuid4().hex[:6])
    jobs.start_console_preview(land.stream(), land.checkpoint, 3, record_to=out).awaitTermination()
    printed = capfd.readouterr().out
    assert printed.count("beijing") == 4 and "batch 0" in printed and "last" in printed.split("batch 1")[1]
    kept = spark.read.parquet(out).groupBy("batch_id").count()
    assert {r["batch_id"]: r["count"] for r in kept.collect()} == {0: 3, 1: 1}


def test_a_deleted_key_stays_deleted_until_a_later_message(spark, scratch):
    land = Landing(spark, scratch, TOPIC_SCHEMA)
    out = os.path.join(scratch, "latest-values-" + uuid.uuid4().hex[:6])

    def message(key, value, seconds, offset):
        return (key, value, "t", 0, offset, T0 + datetime.timedelta(seconds=seconds))

    # Made-up messages: a deletion, then an older message of the same key, then a later one.
    steps = [
        ([message(b"k", b"one", 1, 0), message(b"", b" two ", 1, 1), message(None, b"x", 9, 2)], {"k": "one", "": " two "}),
        ([message(b"k", None, 5, 3), message(b"", b"", 1, 4)], {"": ""}),
        ([message(b"k", b"late", 4, 5)], {"": ""}),
        ([message(b"k", b"new", 6, 6)], {"k": "new", "": ""}),
    ]
    for rows, want in steps:
        land.land(rows)
        jobs.start_latest_values(land.stream(), out, land.checkpoint).awaitTermination()
        assert {r["msg_key"]: r["value"] for r in jobs.latest_values_result(spark, out).collect()} == want


def test_users_who_click_an_ad_again_and_again_are_caught(spark, scratch):
    land = Landing(spark, scratch, CLICK_SCHEMA)
    out = os.path.join(scratch, "repeats-" + uuid.uuid4().hex[:6])

    def click(i, minute, rest):
        return (i, T0 + datetime.timedelta(minutes=minute), f"2026-03-01 {rest}")

    # Made-up clicks, the earliest landing last, one of them delivered three times.
    land.land([click(i, 10 + i, "tom ad1") for i in range(4)] + [click(0, 10, "tom ad1")] * 2 + [click(20 + i, i, "ann ad1") for i in range(5)])
    land.land([click(9, 1, "tom ad1"), click(10, 90, "tom ad1"), click(11, 2, "bo ad1")] + [click(30 + i, i, "bo ad2") for i in range(4)])
    jobs.start_repeat_click_watch(land.stream(), out, land.checkpoint).awaitTermination()
    blocklist = spark.createDataFrame([("ann", True), ("tom", False)], "user_name string, blocked boolean")
    found = [tuple(r) for r in jobs.repeat_clickers(spark, out, blocklist).collect()]
    assert found == [("tom", True, T0 + datetime.timedelta(minutes=13))]
