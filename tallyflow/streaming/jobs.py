"""The streaming jobs: each wires a stream to its operator and a replay-safe sink.

Every ``start_*`` function takes a streaming DataFrame shaped like the matching table
(see ``tallyflow.streaming.sources``), output and checkpoint folders, and a trigger
(``"available_now"`` to process what is there and stop, or an interval such as
``"5 seconds"``); it returns the running ``StreamingQuery``. The ``*_result`` functions
read the current result back from the output folder as a batch DataFrame.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.joins import drop_flagged
from tallyflow.session import shuffled_into
from tallyflow.sources.logs import parse_click_lines, parse_search_lines, search_word
from tallyflow.functions.text import drop_trailing_cr, split_fields
from tallyflow.streaming import operators as ops
from tallyflow.streaming.sources import decode_topic
from tallyflow.streaming.sinks import (
    LatestRows,
    changelog,
    console,
    jdbc_snapshots,
    read_changelog,
    stored_batches,
    write_batch,
)


def start(
    df: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: str | None = "available_now",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` writer; progress and state live in ``checkpoint``."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        w = w.queryName(name)
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


# ---------------------------------------------------------------- landed files


def start_file_lines(files: DataFrame, output: str, checkpoint: str, trigger: str | None = "available_now") -> StreamingQuery:
    """Every line of every landed file, once; restarts resume from the checkpoint's file log."""
    return start(ops.file_lines(files), changelog(output), checkpoint, "append", trigger)


FILE_LINES_SCHEMA = "file_path string, line_no int, line string"


def file_lines_result(spark: SparkSession, output: str) -> DataFrame:
    return read_changelog(spark, output, FILE_LINES_SCHEMA).drop("batch_id")


def start_file_word_counts(
    files: DataFrame, output: str, checkpoint: str, interval: str = "2 seconds",
    watermark: str | None = None, trigger: str | None = "available_now",
) -> StreamingQuery:
    """Word counts per arrival interval of ``modified_at``, each interval counted alone.

    With ``watermark`` (how late a file may land, e.g. ``"0 seconds"`` when files land in
    time order) each interval is emitted once, when event time has passed it; files later
    than that are ignored. Without it every change of an interval is emitted and no file is
    ever too late. ``interval_counts_result`` reads either form.
    """
    counts = ops.interval_counts(
        ops.document_words(files, "modified_at"), "modified_at", interval, watermark=watermark
    )
    return start(counts, INTERVAL_COUNTS.writer(output), checkpoint, "append" if watermark else "update", trigger)


INTERVAL_COUNTS_SCHEMA = "interval_start timestamp, word string, count bigint"
INTERVAL_COUNTS = LatestRows(INTERVAL_COUNTS_SCHEMA, ("interval_start", "word"))


def interval_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return INTERVAL_COUNTS.read(spark, output)


# ---------------------------------------------------------------- topics


def start_topic_values(records: DataFrame, output: str, checkpoint: str, trigger: str | None = "available_now") -> StreamingQuery:
    """Decoded topic messages (keys dropped, tombstones skipped); offsets live in the checkpoint."""
    return start(decode_topic(records), changelog(output), checkpoint, "append", trigger)


TOPIC_VALUES_SCHEMA = "topic string, kafka_partition int, msg_offset bigint, value string, ts timestamp"


def topic_values_result(spark: SparkSession, output: str) -> DataFrame:
    return read_changelog(spark, output, TOPIC_VALUES_SCHEMA).drop("batch_id")


LATEST_VALUES = LatestRows(
    "topic string, msg_key string, value string, ts timestamp, kafka_partition int, msg_offset bigint", ("topic", "msg_key")
)


def start_latest_values(records: DataFrame, output: str, checkpoint: str, trigger: str | None = "available_now") -> StreamingQuery:
    """A table of the latest message of each key of a topic, in whatever order messages arrive.

    The latest is the one with the greatest time, then partition, then offset. Deleted keys
    (whose latest value is NULL) stay in the state, so that no older message brings them back.
    Messages without a key are skipped.
    """
    message = F.struct(F.col("timestamp").alias("ts"), F.col("partition").cast("int").alias("kafka_partition"), F.col("offset").alias("msg_offset"))
    latest = (
        records.where("key IS NOT NULL")
        .groupBy("topic", F.col("key").cast("string").alias("msg_key"))
        .agg(F.max(F.struct(message.alias("at"), F.col("value").cast("string").alias("value"))).alias("latest"))
        .select("topic", "msg_key", "latest.value", "latest.at.*")
    )
    return start(latest, LATEST_VALUES.writer(output), checkpoint, "update", trigger)


def latest_values_result(spark: SparkSession, output: str) -> DataFrame:
    """The keys that are not deleted, with their latest value and where it stands in the topic."""
    return LATEST_VALUES.read(spark, output).where("value IS NOT NULL")


def start_topic_interval_counts(
    records: DataFrame, output: str, checkpoint: str, interval: str = "5 seconds", trigger: str | None = "available_now"
) -> StreamingQuery:
    """Word counts per interval of message time; late messages still count in their own interval."""
    values = decode_topic(records)
    counts = ops.interval_counts(ops.words(values, "value", "ts"), "ts", interval)
    return start(counts, INTERVAL_COUNTS.writer(output), checkpoint, "update", trigger)


def start_running_counts(
    values: DataFrame, output: str, checkpoint: str, output_mode: str = "complete", trigger: str | None = "available_now"
) -> StreamingQuery:
    """Running word totals over a stream of text ``value`` rows.

    ``complete`` writes every word's total after each batch; ``update`` only the words the
    batch changed (much less output for large vocabularies); the result is the same.
    """
    counts = ops.running_counts(ops.words(values, "value"))
    writer = RUNNING_COUNTS.whole_writer(output) if output_mode == "complete" else RUNNING_COUNTS.writer(output)
    return start(counts, writer, checkpoint, output_mode, trigger)


RUNNING_COUNTS = LatestRows("word string, count bigint", ("word",))


def running_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return RUNNING_COUNTS.read(spark, output)


def start_counts_to_database(
    values: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """After each batch, append a snapshot of all running totals as ``(batch_id, word, count)``."""
    counts = ops.running_counts(ops.words(values, "value"))
    return start(counts, jdbc_snapshots(url, table, properties), checkpoint, "complete", trigger)


# ---------------------------------------------------------------- search stream


def search_words(lines: DataFrame, *keep: str) -> DataFrame:
    """``(word, *keep)`` of search lines with three or more TAB fields."""
    parts = split_fields(drop_trailing_cr(F.col("line")), "\t")
    return lines.where(F.size(parts) >= 3).select(*keep, search_word("line").alias("word"))


def _search_panes(lines: DataFrame, slide: str, watermark: str | None = None) -> DataFrame:
    return ops.interval_counts(search_words(lines, "arrived_at"), "arrived_at", slide, watermark=watermark)


def start_sliding_counts(
    lines: DataFrame, output: str, checkpoint: str, slide: str = "10 seconds", watermark: str | None = None,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Searches per word behind sliding windows of arrival time; every delivery counts.

    The state holds one count for each word and pane, an interval as long as the slide.
    ``sliding_counts_result`` adds up the panes of each window.
    """
    return start(_search_panes(lines, slide, watermark), INTERVAL_COUNTS.writer(output), checkpoint, "update", trigger)


def sliding_counts_result(spark: SparkSession, output: str, size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """``(window_start, window_end, word, count)`` of windows of ``size``, a multiple of the job's ``slide``."""
    return ops.window_counts(INTERVAL_COUNTS.read(spark, output), size, slide)


WINDOW_TOP = LatestRows(
    "window_start timestamp, window_end timestamp, rank int, word string, count bigint", ("window_start", "window_end", "rank")
)

# Counts of words in windows that one task adds up and ranks, about.
WINDOW_ROWS = 200_000

# Parts of the stored panes that a task gets, at least about, so that tasks come out even.
PARTS_OF_TASK = 16


def start_window_top(
    lines: DataFrame, output: str, checkpoint: str, size: str = "60 seconds", slide: str = "10 seconds", n: int = 3,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """The ``n`` most searched words of each sliding window, written to ``output/rankings`` once the window is closed.

    A window is closed when a search has arrived in a pane at or after its end. A search that
    comes later still counts: the rankings of its windows are written again, under the batch
    that brought it. ``size`` is a multiple of ``slide``.
    """
    length, step = lines.sparkSession.sql(f"SELECT interval {size}, interval {slide}").first()

    def span(time: Column) -> Column:
        """The number of the span, ten windows long, in which a window starts."""
        return F.floor(F.unix_micros(time) / (10 * length // datetime.timedelta(microseconds=1)))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        INTERVAL_COUNTS.writer(f"{output}/panes")(batch, batch_id)
        if batch_id not in stored_batches(spark, f"{output}/panes"):
            return
        changed = spark.read.parquet(f"{output}/panes/batch_id={batch_id}").select("interval_start")
        micros = F.unix_micros("interval_start")
        first, latest = changed.agg(F.min(micros), F.max(micros)).first()
        before = [b for b in stored_batches(spark, f"{output}/closed") if b < batch_id]
        closed = spark.read.parquet(f"{output}/closed/batch_id={before[-1]}").first()["until"] if before else None
        until = latest if closed is None else max(latest, closed)
        write_batch(spark.createDataFrame([(until,)], "until long"), batch_id, f"{output}/closed")

        since = F.timestamp_micros(F.lit(first if closed is None else min(first, closed))) - F.expr(f"interval {size}")

        def spread(panes: DataFrame) -> DataFrame:
            """Each pane under every span in which one of its windows starts: one span, or two near an edge."""
            spans = F.sequence(span(F.expr(f"interval_start - interval {size} + interval {slide}")), span(F.col("interval_start")))
            return panes.where(F.col("interval_start") >= since).withColumn("span", F.explode(spans))

        # Spans with windows to rank: those that this batch closes, and closed ones that it changes.
        spans = spread(INTERVAL_COUNTS.stored(spark, f"{output}/panes", batch_id)).groupBy("span").agg(
            (F.count("*") * (length // step)).alias("rows"), F.max("batch_id").alias("changed"), F.max("interval_start").alias("last")
        )
        if closed is not None:
            spans = spans.where((F.col("changed") == batch_id) | (F.unix_micros(F.expr(f"last + interval {size}")) > closed))
        spans = spans.select("span", "rows", F.ceil(F.col("rows") * PARTS_OF_TASK / WINDOW_ROWS).alias("parts")).persist()
        try:
            with shuffled_into(spark, -(-(spans.agg(F.sum("rows")).first()[0] or 0) // WINDOW_ROWS)):
                # Panes are dealt out before they are repeated for each window. A part has all panes of
                # its words in a span, so it adds up their windows and passes on the first words only.
                part = F.xxhash64("span", F.pmod(F.xxhash64("word"), "parts")).alias("part")
                panes = spread(INTERVAL_COUNTS.read(spark, f"{output}/panes", batch_id)).join(spans, "span").select("interval_start", "word", "count", "span", part)
                windows = ops.pane_windows(panes.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part"), size, slide)
                windows = windows.where((span(F.col("window_start")) == F.col("span")) & (F.unix_micros("window_end") <= until))
                ranked = ops.rank_windows(windows.groupBy("part", "window_start", "window_end", "word").agg(F.sum("count").alias("count")), n)
                if closed is not None:
                    touched = ops.pane_windows(changed.distinct(), size, slide).select("window_start", "window_end").distinct().withColumn("touched", F.lit(True))
                    ranked = ranked.join(touched, ["window_start", "window_end"], "left").where((F.unix_micros("window_end") > closed) | F.col("touched")).drop("touched")
                WINDOW_TOP.writer(f"{output}/rankings")(ranked, batch_id)
        finally:
            spans.unpersist()

    return start(_search_panes(lines, slide), write, checkpoint, "update", trigger)


def window_top_result(spark: SparkSession, output: str, n: int | None = None) -> DataFrame:
    """The latest ranking of each closed window, or its first ``n`` words."""
    ranked = WINDOW_TOP.read(spark, f"{output}/rankings")
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def start_hourly_counts(
    lines: DataFrame, output: str, checkpoint: str, trigger: str | None = "available_now",
) -> StreamingQuery:
    """Searches per word per UTC hour of arrival, each ``line_id`` counted once.

    Delivered ids are remembered in the state store, so no row is dropped as late. The
    words are cut out first, so that whole lines are neither shuffled nor kept.
    """
    once = search_words(lines, "line_id", "arrived_at").dropDuplicates(["line_id"])
    counts = ops.interval_counts(once, "arrived_at", "1 hour")
    counts = counts.withColumnRenamed("interval_start", "window_start")
    return start(counts, HOURLY_COUNTS.writer(output), checkpoint, "update", trigger)


HOURLY_COUNTS = LatestRows("window_start timestamp, word string, count bigint", ("window_start", "word"))


def hourly_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return HOURLY_COUNTS.read(spark, output)


INGEST_COLUMNS = ["line_id", "arrived_at", "event_date", "user_name", "word", "city", "platform", "version"]


def start_search_ingest(
    lines: DataFrame, target: str, quarantine: str, checkpoint: str, trigger: str | None = "available_now",
) -> StreamingQuery:
    """Load the search stream into a table partitioned by ``event_date``, each delivery once.

    Delivery ids are de-duplicated across batches in the state store; each batch writes its
    rows below ``event_date=<d>/batch_id=<b>`` (replaced on replay) and its invalid lines,
    with their reason, to ``quarantine``.
    """
    parsed = parse_search_lines(lines.dropDuplicates(["line_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
            write_batch(good, batch_id, target, partition_by=["event_date"])
            bad = batch.where(F.col("reason").isNotNull()).select("line_id", "arrived_at", "line", "reason")
            write_batch(bad, batch_id, quarantine)
        finally:
            batch.unpersist()

    return start(parsed, write, checkpoint, "append", trigger)


INGEST_SCHEMA = (
    "line_id bigint, arrived_at timestamp, user_name string, word string, city string, "
    "platform string, version string, event_date date"
)


def ingest_result(spark: SparkSession, target: str) -> DataFrame:
    return read_changelog(spark, target, INGEST_SCHEMA).select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- click stream


def start_click_filter(
    clicks: DataFrame, read_blocklist: Callable[[], DataFrame], output: str, quarantine: str, checkpoint: str,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Pass the raw click lines of users not blocked; lines without a user field go to quarantine.

    ``read_blocklist`` opens the blocklist and is called in every micro-batch, so rows added
    to it, or a rewritten list, apply from the next batch. Each row is kept or dropped,
    never multiplied.
    """
    parts = split_fields(F.col("line"), " ")
    keyed = clicks.select("click_id", "line", F.get(parts, 1).alias("user_name"), F.size(parts).alias("_n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        named = batch.where(F.col("_n") >= 2)
        passing = drop_flagged(named, read_blocklist(), "user_name", "user_name", "blocked")
        write_batch(passing.select("click_id", "line"), batch_id, output)
        unkeyed = batch.where(F.col("_n") < 2).select("click_id", "line", F.lit("no user field").alias("reason"))
        write_batch(unkeyed, batch_id, quarantine)

    return start(keyed, write, checkpoint, "append", trigger)


CLICK_FILTER_SCHEMA = "click_id bigint, line string"


def click_filter_result(spark: SparkSession, output: str) -> DataFrame:
    return read_changelog(spark, output, CLICK_FILTER_SCHEMA).drop("batch_id")


def start_user_click_state(clicks: DataFrame, output: str, checkpoint: str, trigger: str | None = "available_now") -> StreamingQuery:
    """Per-user clicks, first and last arrival, folded in the state store; emits touched users."""
    parts = split_fields(F.col("line"), " ")
    keyed = clicks.where(F.size(parts) >= 2).select(F.get(parts, 1).alias("user_name"), "arrived_at")
    return start(ops.user_click_fold(keyed), CLICK_STATE.writer(output), checkpoint, "update", trigger)


CLICK_STATE = LatestRows("user_name string, clicks bigint, first_at timestamp, last_at timestamp", ("user_name",))


def user_click_state_result(spark: SparkSession, output: str) -> DataFrame:
    return CLICK_STATE.read(spark, output)


REPEATED_CLICKS = LatestRows("clicked string, user_name string, updated_at timestamp", ("clicked",))


def start_repeat_click_watch(
    clicks: DataFrame, output: str, checkpoint: str, limit: int = 5, trigger: str | None = "available_now"
) -> StreamingQuery:
    """Watch for users who click the same ad ``limit`` times on one day; ``repeat_clickers`` lists them.

    Each ``click_id`` counts once. The state of a user, ad and day is the times of its first
    ``limit`` clicks, so clicks may come in any order and none is too late.
    """
    counted = parse_click_lines(clicks).where(F.col("reason").isNull()).dropDuplicates(["click_id"])
    # Neither dates nor names nor ads hold spaces: they were cut at them.
    keyed = counted.select(F.concat_ws(" ", "date", "user_name", "ad_id").alias("clicked"), "arrived_at")
    caught = ops.first_times(keyed, "clicked", "arrived_at", limit).where(F.size("times") >= limit).select(
        "clicked", F.split("clicked", " ")[1].alias("user_name"), F.element_at("times", limit).alias("updated_at")
    )
    return start(caught, REPEATED_CLICKS.writer(output), checkpoint, "update", trigger)


def repeat_clickers(spark: SparkSession, output: str, blocklist: DataFrame) -> DataFrame:
    """New blocklist rows ``(user_name, blocked, updated_at)`` for users caught who are not blocked yet.

    ``updated_at`` is when the click arrived that caught the user first.
    """
    caught = REPEATED_CLICKS.read(spark, output).groupBy("user_name").agg(F.min("updated_at").alias("updated_at"))
    return drop_flagged(caught, blocklist, "user_name", "user_name", "blocked").select("user_name", F.lit(True).alias("blocked"), "updated_at")


def start_ad_hourly_reach(
    clicks: DataFrame, output: str, checkpoint: str, lg_k: int = 12, watermark: str | None = None,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Distinct users per ad and UTC hour of arrival, for pacing, kept as sketches in state.

    Countable clicks (three or more fields, a non-empty user, an ``ad`` + digits id) feed
    one HyperLogLog sketch per (hour, ad): exact while small, fixed size (``2**lg_k``
    registers, about 1.6 % error at 12) when large, merged across batches in the state
    store. With ``watermark`` the state of hours older than that is dropped.
    """
    counted = parse_click_lines(clicks).where(F.col("reason").isNull())
    if watermark:
        counted = counted.withWatermark("arrived_at", watermark)
    sketches = counted.groupBy(F.window("arrived_at", "1 hour"), "ad_id").agg(
        F.hll_sketch_agg("user_name", lg_k).alias("_sketch")
    )
    reach = sketches.select(
        F.col("window.start").alias("hour_start"), "ad_id",
        F.hll_sketch_estimate("_sketch").cast("double").alias("reach_estimate"),
    )
    return start(reach, AD_REACH.writer(output), checkpoint, "update", trigger)


AD_REACH = LatestRows("hour_start timestamp, ad_id string, reach_estimate double", ("hour_start", "ad_id"))


def ad_hourly_reach_result(spark: SparkSession, output: str) -> DataFrame:
    return AD_REACH.read(spark, output)


# ---------------------------------------------------------------- generic per-batch steps


def start_batch_transform(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Run any batch operator (windows, sorts, joins to other tables) on each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), batch_id, output)

    return start(df, write, checkpoint, "append", trigger)


def start_console_preview(
    df: DataFrame, checkpoint: str, num_rows: int = 10, record_to: str | None = None,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each micro-batch; optionally keep them in ``record_to``."""
    show = console(num_rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        show(batch, batch_id)
        if record_to:
            write_batch(batch.limit(num_rows), batch_id, record_to)

    return start(df, write, checkpoint, "append", trigger)
