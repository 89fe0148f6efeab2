"""Command-line entry points: ``python -m tallyflow <job> [options]``.

Every job takes its input paths, an output location and its parameters as arguments,
and runs on the Spark session that ``spark-submit`` (or a local master) provides.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _allow(args) -> dict:
    return {"city": args.city, "platform": args.platform, "version": args.version}


def _search_parser(sub, name, help_text):
    p = sub.add_parser(name, help=help_text)
    p.add_argument("--input", required=True, help="search_log_lines Parquet file, or a folder of text files")
    p.add_argument("--output", required=True)
    p.add_argument("--city", nargs="*", default=["beijing"])
    p.add_argument("--platform", nargs="*", default=["android"])
    p.add_argument("--version", nargs="*", default=["1.0", "1.2", "1.5"])
    p.add_argument("--overwrite", action="store_true")
    return p


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyflow", description=__doc__)
    parser.add_argument("--master", help="Spark master URL when not started by spark-submit, e.g. local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the session has none")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("word_count", help="count words of all files under the inputs, write (word,count) lines")
    p.add_argument("--input", nargs="+", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--min-partitions", type=int)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("document_word_ranking", help="rank words over whole files, most frequent first")
    p.add_argument("--input", nargs="+", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--overwrite", action="store_true")

    _search_parser(sub, "daily_search_uv", "unique searchers per day and term after allow-lists")
    p = _search_parser(sub, "daily_top_searches", "each day's top terms by unique searchers")
    p.add_argument("--top", type=int, default=3)
    p.add_argument("--view", default="daily_search_uv")

    p = sub.add_parser("daily_log_counts", help="valid 'date id price' lines per date")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("secondary_sort", help="order integer-pair lines by both fields, descending")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("json_to_parquet", help="JSON-lines people files to Parquet (name, age)")
    p.add_argument("--input", nargs="+", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("high_scores_json", help="scores above a threshold with ages, as JSON lines")
    p.add_argument("--scores", required=True)
    p.add_argument("--profiles", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--threshold", type=int, default=80)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("high_scores_catalog", help="load delimited tables, left-join high scores, save a table")
    p.add_argument("--scores", required=True, help="tab-separated 'name score' files")
    p.add_argument("--profiles", required=True, help="tab-separated 'name age' files")
    p.add_argument("--location", required=True, help="folder for the tables' files")
    p.add_argument("--prefix", default="tallyflow")
    p.add_argument("--threshold", type=int, default=80)

    p = sub.add_parser("high_scores_jdbc", help="database scores and profiles, inner join, replace a table")
    p.add_argument("--url", required=True)
    p.add_argument("--scores-table", required=True)
    p.add_argument("--profiles-table", required=True)
    p.add_argument("--target-table", required=True)
    p.add_argument("--user")
    p.add_argument("--password")
    p.add_argument("--threshold", type=int, default=80)

    p = sub.add_parser("top_sales_per_category", help="load tab-separated sales into a table, top rows per category")
    p.add_argument("--input", required=True)
    p.add_argument("--location", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--table", default="sales")
    p.add_argument("--top", type=int, default=3)
    p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("stream", help="run a streaming job until stopped, or once over what has landed")
    p.add_argument("stream_job", choices=sorted(STREAM_JOBS))
    p.add_argument(
        "--landing",
        help="folder the input lands in: text files for file_* and *word_counts*, Parquet with (line_id, arrived_at, line) "
        "for search jobs, (click_id, arrived_at, line) for click jobs and a topic's columns for topic jobs",
    )
    p.add_argument("--brokers", help="read topics from these brokers instead of a folder (topic jobs and *word_counts*)")
    p.add_argument("--topics", nargs="+", help="topics to read from the brokers")
    p.add_argument("--socket", metavar="HOST:PORT", help="read lines from a text server instead of a folder (*word_counts*)")
    p.add_argument("--output", help="output folder (changelog by batch_id) or target table folder")
    p.add_argument("--url", help="database to write to (word_counts_to_database)")
    p.add_argument("--table", help="database table to write to")
    p.add_argument("--user")
    p.add_argument("--password")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--quarantine", help="folder for invalid lines (search_ingest, click_filter)")
    p.add_argument("--blocklist", help="Parquet blocklist (user_name, blocked) for click_filter")
    p.add_argument("--trigger", default="5 seconds")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return parser


SEARCH_LANDING = "line_id bigint, arrived_at timestamp, line string"
CLICK_LANDING = "click_id bigint, arrived_at timestamp, line string"
TOPIC_LANDING = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
STREAM_JOBS = {
    "file_lines", "file_word_counts", "running_word_counts", "word_counts_to_database", "sliding_search_counts",
    "window_top_searches", "hourly_search_counts", "search_ingest", "click_filter", "user_click_state",
    "ad_hourly_reach", "topic_values", "latest_topic_values", "topic_word_counts",
}


def _need(args, *names: str) -> None:
    missing = [f"--{name}" for name in names if not getattr(args, name)]
    if missing:
        raise SystemExit(f"{args.stream_job} needs {' and '.join(missing)}")


def run_stream(args, spark: SparkSession):
    from tallyflow.streaming import jobs, sources

    trigger = "available_now" if args.once else args.trigger
    name = args.stream_job
    _need(args, *(["url", "table"] if name == "word_counts_to_database" else ["output"]))

    def landed(schema: str):
        _need(args, "landing")
        return spark.readStream.schema(schema).parquet(args.landing)

    def records():
        if args.brokers:
            _need(args, "topics")
            return sources.kafka_stream(spark, args.brokers, ",".join(args.topics))
        return landed(TOPIC_LANDING)

    def values():
        if args.brokers:
            return sources.decode_topic(records())
        if args.socket:
            host, _, port = args.socket.rpartition(":")
            return sources.socket_lines(spark, host, int(port))
        _need(args, "landing")
        return sources.line_stream(spark, args.landing)

    if name.startswith("file_"):
        _need(args, "landing")
    if name == "file_lines":
        query = jobs.start_file_lines(sources.file_stream(spark, args.landing), args.output, args.checkpoint, trigger)
    elif name == "file_word_counts":
        query = jobs.start_file_word_counts(
            sources.file_stream(spark, args.landing), args.output, args.checkpoint, trigger=trigger
        )
    elif name == "running_word_counts":
        query = jobs.start_running_counts(values(), args.output, args.checkpoint, trigger=trigger)
    elif name == "word_counts_to_database":
        login = {k: v for k, v in (("user", args.user), ("password", args.password)) if v}
        query = jobs.start_counts_to_database(values(), args.url, args.table, args.checkpoint, login, trigger)
    elif name == "topic_values":
        query = jobs.start_topic_values(records(), args.output, args.checkpoint, trigger)
    elif name == "latest_topic_values":
        query = jobs.start_latest_values(records(), args.output, args.checkpoint, trigger)
    elif name == "topic_word_counts":
        query = jobs.start_topic_interval_counts(records(), args.output, args.checkpoint, trigger=trigger)
    elif name == "sliding_search_counts":
        query = jobs.start_sliding_counts(landed(SEARCH_LANDING), args.output, args.checkpoint, trigger=trigger)
    elif name == "window_top_searches":
        query = jobs.start_window_top(landed(SEARCH_LANDING), args.output, args.checkpoint, trigger=trigger)
    elif name == "hourly_search_counts":
        query = jobs.start_hourly_counts(landed(SEARCH_LANDING), args.output, args.checkpoint, trigger=trigger)
    elif name == "search_ingest":
        query = jobs.start_search_ingest(
            landed(SEARCH_LANDING), args.output, args.quarantine or args.output + "_quarantine", args.checkpoint,
            trigger=trigger,
        )
    elif name == "click_filter":
        _need(args, "blocklist")
        query = jobs.start_click_filter(
            landed(CLICK_LANDING), lambda: spark.read.parquet(args.blocklist), args.output,
            args.quarantine or args.output + "_quarantine", args.checkpoint, trigger,
        )
    elif name == "ad_hourly_reach":
        query = jobs.start_ad_hourly_reach(landed(CLICK_LANDING), args.output, args.checkpoint, trigger=trigger)
    else:
        query = jobs.start_user_click_state(landed(CLICK_LANDING), args.output, args.checkpoint, trigger)
    query.awaitTermination()
    return query


def run(args, spark: SparkSession):
    from tallyflow.plans import numbers, people, sales, scores, search, words

    if args.job == "stream":
        return run_stream(args, spark)
    if args.job == "word_count":
        return words.run_word_count(spark, args.input, args.output, args.overwrite, args.min_partitions)
    if args.job == "document_word_ranking":
        return words.run_document_word_ranking(spark, args.input, args.output, args.overwrite)
    if args.job == "daily_search_uv":
        return search.run_daily_search_uv(spark, args.input, args.output, _allow(args), args.overwrite)
    if args.job == "daily_top_searches":
        return search.run_daily_top_searches(
            spark, args.input, args.output, _allow(args), args.top, args.view, args.overwrite
        )
    if args.job == "daily_log_counts":
        return numbers.run_daily_log_counts(spark, args.input, args.output, args.quarantine, args.overwrite)
    if args.job == "secondary_sort":
        return numbers.run_secondary_sort(spark, args.input, args.output, args.quarantine, args.overwrite)
    if args.job == "json_to_parquet":
        return people.run_json_to_parquet(spark, args.input, args.output, args.overwrite)
    if args.job == "high_scores_json":
        return scores.run_high_scores_json(
            spark, args.scores, args.profiles, args.output, args.threshold, args.overwrite
        )
    if args.job == "high_scores_catalog":
        return scores.run_high_scores_catalog(
            spark, args.scores, args.profiles, args.location, args.prefix, args.threshold
        )
    if args.job == "high_scores_jdbc":
        props = {k: v for k, v in (("user", args.user), ("password", args.password)) if v}
        return scores.run_high_scores_jdbc(
            spark, args.url, args.scores_table, args.profiles_table, args.target_table, props, args.threshold
        )
    if args.job == "top_sales_per_category":
        ranked = sales.run_top_sales(spark, args.input, args.location, args.table, args.top)
        ranked.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
        return ranked
    raise ValueError(args.job)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"tallyflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = run(args, spark)
    if isinstance(result, dict):
        print(json.dumps(result))
    return 0


if __name__ == "__main__":
    sys.exit(main())
