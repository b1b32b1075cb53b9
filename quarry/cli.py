"""Command-line entry: ``python -m quarry <command> ...``.

Commands
  words INPUT OUT1 OUT2 PREFIX   prefix statistics (printed), near-maximum words (OUT1,
                                 count printed) and the frequency histogram (OUT2)
  baskets REVIEWS_CSV OUT [--min-count N] [--top K]
                                 product pairs reviewed together from headed review
                                 CSV: frequent pairs written to OUT, the top K printed
  ingest-reviews REVIEWS_CSV TABLE
                                 headed review CSV into a typed Parquet table
  ingest-stations TABLE [--a PATH] [--b PATH] [--c PATH]
                                 station readings in layouts a, b and c into one table
  quarantine --tables DIR --usable PATH --quarantined PATH
                                 split station readings into usable rows and
                                 quarantined rows with their reason, as two tables
  explain JOB --tables DIR       print the formatted physical plan of a batch job
                                 (pushed filters, read columns, shuffles, joins)
  run JOB --tables DIR [--out PATH]
                                 run a batch job over a folder of tables and write its
                                 result (text, CSV or one file, as the job calls for)
  stream JOB (--tables DIR | --socket HOST:PORT) --out PATH --checkpoint PATH
         [--interval SEC] [--timeout SEC] [--max-files-per-trigger N]
         [--bounds PATH] [--live]
                                 run a streaming job; without --interval it processes
                                 what is available and stops, and a rerun resumes
"""

from __future__ import annotations

import argparse
import sys
from inspect import unwrap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import baskets, forum, logs, prices, sensors, stations, trends, viewing, words
from quarry.plans.ingest import ingest_reviews_csv, ingest_station_layouts
from quarry.session import build_session
from quarry.sources.sinks import write_csv, write_single_text_file, write_table, write_text
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import jobs as streams
from quarry.sources.text import read_reviews_csv
from quarry.streaming.sources import socket_lines
from quarry.streaming.sources import stream_table as stream_source
from quarry.streaming.sources import stream_table_lines as stream_source_lines

# How each batch job's result is written: "text" (a line per row), "csv" (with header),
# "single" (one text file) or "table" (Parquet).
def _quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_status_quarantine(read_table(spark, folder, "station_status"),
                                              read_table(spark, folder, "stations"))


BATCH_JOBS = {
    "log_search": (logs.log_search_from_tables, "text"),
    "log_distinct_clients": (logs.log_distinct_clients_from_tables, "text"),
    "log_hits_per_client": (logs.log_hits_per_client_from_tables, "text"),
    "distinct_clients_estimate": (logs.distinct_clients_estimate_from_tables, "text"),
    "reading_max": (sensors.reading_max_from_tables, "text"),
    "reading_top_values": (sensors.reading_top_values_from_tables, "text"),
    "readings_at_max": (sensors.readings_at_max_from_tables, "text"),
    "dates_at_max": (sensors.dates_at_max_from_tables, "text"),
    "reading_mean": (sensors.reading_mean_from_tables, "text"),
    "sensor_max": (sensors.sensor_max_from_tables, "text"),
    "repeat_exceeders": (sensors.repeat_exceeders_from_tables, "text"),
    "exceedance_dates": (sensors.exceedance_dates_from_tables, "text"),
    "exceedance_dates_all": (sensors.exceedance_dates_all_from_tables, "text"),
    "repeat_exceedance_dates": (sensors.repeat_exceedance_dates_from_tables, "text"),
    "exceedance_ranking": (sensors.exceedance_ranking_from_tables, "text"),
    "top_exceeders": (sensors.top_exceeders_from_tables, "text"),
    "sensors_never_exceeding": (sensors.sensors_never_exceeding_from_tables, "text"),
    "sensor_value_range": (sensors.sensor_value_range_from_tables, "text"),
    "exceedances_per_date": (sensors.exceedances_per_date_from_tables, "text"),
    "exceedance_streaks": (sensors.exceedance_streaks_from_tables, "text"),
    "questions_with_answers": (forum.questions_with_answers_from_tables, "json"),
    "unanswered_questions": (forum.unanswered_questions_from_tables, "text"),
    "answer_counts": (forum.answer_counts_from_tables, "text"),
    "orphan_answers": (forum.orphan_answers_from_tables, "text"),
    "critical_stations": (stations.critical_stations_from_tables, "text"),
    "critical_station_slots": (stations.critical_station_slots_from_tables, "text"),
    "full_neighborhoods": (stations.full_neighborhoods_from_tables, "text"),
    "full_station_clusters": (stations.full_station_clusters_from_tables, "text"),
    "station_criticality": (stations.station_criticality_from_tables, "text"),
    "station_hourly_occupancy": (stations.station_hourly_occupancy_from_tables, "text"),
    "worst_timeslot": (stations.worst_timeslot_from_tables, "text"),
    "kml_markers": (stations.kml_markers_from_tables, "single"),
    "critical_timeslots": (stations.critical_timeslots_from_tables, "csv"),
    "critical_timeslots_sql": (stations.critical_timeslots_sql_from_tables, "csv"),
    "station_status_quarantine": (_quarantine, "table"),
    "misleading_profiles": (viewing.misleading_profiles_from_tables, "text"),
    "misleading_genres": (viewing.misleading_genres_from_tables, "text"),
    "user_genre_views": (viewing.user_genre_views_from_tables, "text"),
    "unknown_movie_views": (viewing.unknown_movie_views_from_tables, "text"),
    "viewing_time_per_genre": (viewing.viewing_time_per_genre_from_tables, "text"),
    "increasing_runs": (trends.increasing_runs_from_tables, "text"),
    "series_gaps": (trends.series_gaps_from_tables, "text"),
    "prefix_stats": (words.prefix_stats_from_tables, "text"),
    "near_max_words": (words.near_max_words_from_tables, "text"),
    "frequency_histogram": (words.frequency_histogram_from_tables, "text"),
    "user_baskets": (baskets.user_baskets_from_tables, "text"),
    "pair_counts": (baskets.pair_counts_from_tables, "text"),
    "frequent_pairs": (baskets.frequent_pairs_from_tables, "text"),
    "top_pairs": (baskets.top_pairs_from_tables, "text"),
    "product_review_stats": (baskets.product_review_stats_from_tables, "text"),
    "repeated_reviews": (baskets.repeated_reviews_from_tables, "text"),
    "review_helpfulness": (baskets.review_helpfulness_from_tables, "text"),
    "price_history_bounds": (prices.price_history_bounds_from_tables, "table"),
}

STATUS_STREAMS = {
    "full_station_alerts": streams.full_station_alerts,
    "full_reading_counts": streams.full_reading_counts,
    "full_stations_per_window": streams.full_stations_per_window,
    "max_free_slots": streams.max_free_slots,
    "running_station_criticality": streams.running_station_criticality,
    "batch_time_full_counts": streams.batch_time_full_counts,
}


def _write(df: DataFrame, how: str, path: str) -> None:
    if how == "csv":
        write_csv(df, path)
    elif how == "single":
        write_single_text_file(df, path)
    elif how == "table":
        write_table(df, path)
    elif how == "json":
        forum.write_questions_with_answers(df, path)
    else:
        write_text(df, path)


def _read_words(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["word_frequencies"]).parquet(path)
    # Tab-separated "word<TAB>freq" lines.
    return (spark.read.schema(SCHEMAS["word_frequencies"]).option("sep", "\t").csv(path))


def run_words(spark: SparkSession, input_path: str, out_near: str, out_hist: str,
              prefix: str) -> None:
    table = _read_words(spark, input_path)
    n_words, max_freq = words.prefix_stats(table, prefix).first()
    print(f"words starting with {prefix!r}: {n_words}")
    print(f"maximum frequency: {max_freq}")
    near = words.near_max_words(table, prefix)
    write_text(near, out_near)
    print(f"words above 80% of the maximum: {near.count()}")
    write_text(words.frequency_histogram(table), out_hist)


def run_baskets(spark: SparkSession, reviews_csv: str, out: str, min_count: int = 2,
                top: int = 10) -> None:
    reviews = read_reviews_csv(spark, reviews_csv)
    write_text(baskets.frequent_pairs(reviews, min_count), out)
    for product_a, product_b, n in baskets.top_pairs(reviews, top, min_count).collect():
        print(f"{product_a},{product_b}\t{n}")


def _trigger(interval: float | None) -> dict | None:
    return {"processingTime": f"{interval} seconds"} if interval else None


def run_stream(spark: SparkSession, job: str, tables: str | None, out: str, checkpoint: str,
               interval: float | None, timeout: float | None,
               max_files: int | None = None, socket: str | None = None,
               bounds_table: str | None = None, live: bool = False) -> None:
    trigger = _trigger(interval)
    if live:
        # Windows are published again whenever they change.
        if job == "full_reading_counts":
            streams.live_full_reading_counts(stream_source(spark, tables, "station_status", max_files),
                                             out, checkpoint,
                                             trigger=trigger, timeout=timeout)
        elif job == "stock_window_extremes":
            ticks = stream_source(spark, tables, "stock_ticks", max_files)
            streams.live_window_aggregate(
                ticks.where(F.col("price").isNotNull()),
                {"max_price": F.max("price"), "min_price": F.min("price"),
                 "ticks": F.count("price")},
                out, checkpoint, "30 seconds", keys=("stock_id",),
                trigger=trigger, timeout=timeout)
        else:
            raise SystemExit("--live serves full_reading_counts and stock_window_extremes")
        return
    if socket:
        if job not in ("stream_tokens", "stream_word_counts"):
            raise SystemExit("--socket serves the text-line jobs stream_tokens and stream_word_counts")
        if not interval:
            raise SystemExit("a socket cannot replay its lines; give --interval")
        host, port = socket.rsplit(":", 1)
        lines = socket_lines(spark, host, int(port))
        job_fn = streams.stream_tokens if job == "stream_tokens" else streams.stream_word_counts
        job_fn(lines, out, checkpoint, trigger=trigger, timeout=timeout)
        return

    def stream_table(spark_: SparkSession, folder: str, name: str):
        return stream_source(spark_, folder, name, max_files)

    def stream_table_lines(spark_: SparkSession, folder: str):
        return stream_source_lines(spark_, folder, max_files_per_trigger=max_files)
    if job in STATUS_STREAMS:
        STATUS_STREAMS[job](stream_table(spark, tables, "station_status"), out, checkpoint,
                            trigger=trigger, timeout=timeout)
    elif job == "named_station_alerts":
        streams.named_station_alerts(stream_table(spark, tables, "station_status"),
                                     read_table(spark, tables, "stations"), out, checkpoint,
                                     trigger=trigger, timeout=timeout)
    elif job in ("price_swings", "price_swings_sliding", "stock_window_extremes"):
        size, slide = {"price_swings": ("30 seconds", None),
                       "price_swings_sliding": ("60 seconds", "30 seconds"),
                       "stock_window_extremes": ("30 seconds", None)}[job]
        streams.window_extremes(stream_table(spark, tables, "stock_ticks"), out, checkpoint,
                                size, slide, trigger=trigger, timeout=timeout)
    elif job in ("price_anomalies", "price_anomalies_sliding"):
        # Historical bounds are a static table: the one given, or one written beside the
        # output on the first run and reused by every restart.
        bounds_path = bounds_table or f"{out}-bounds"
        if not _exists(spark, bounds_path):
            prices.write_history_bounds(unwrap(prices.price_history_bounds_from_tables)(spark, tables),
                                        bounds_path)
        bounds = spark.read.parquet(bounds_path)
        slide = "5 seconds" if job.endswith("sliding") else None
        streams.price_anomalies(stream_table(spark, tables, "stock_ticks"), bounds, out,
                                checkpoint, "10 seconds", slide, trigger=trigger, timeout=timeout)
    elif job == "stream_tokens":
        streams.stream_tokens(stream_table_lines(spark, tables), out, checkpoint,
                              trigger=trigger, timeout=timeout)
    elif job == "stream_word_counts":
        streams.stream_word_counts(stream_table_lines(spark, tables), out, checkpoint,
                                   trigger=trigger, timeout=timeout)
    else:
        raise SystemExit(f"unknown streaming job {job!r}")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    w = sub.add_parser("words")
    w.add_argument("input")
    w.add_argument("out_near")
    w.add_argument("out_hist")
    w.add_argument("prefix")
    b = sub.add_parser("baskets")
    b.add_argument("reviews_csv")
    b.add_argument("out")
    b.add_argument("--min-count", type=int, default=2)
    b.add_argument("--top", type=int, default=10)
    ir = sub.add_parser("ingest-reviews")
    ir.add_argument("reviews_csv")
    ir.add_argument("table")
    ist = sub.add_parser("ingest-stations")
    ist.add_argument("table")
    ist.add_argument("--a")
    ist.add_argument("--b")
    ist.add_argument("--c")
    qa = sub.add_parser("quarantine")
    qa.add_argument("--tables", required=True)
    qa.add_argument("--usable", required=True)
    qa.add_argument("--quarantined", required=True)
    e = sub.add_parser("explain")
    e.add_argument("job", choices=sorted(BATCH_JOBS))
    e.add_argument("--tables", required=True)
    r = sub.add_parser("run")
    r.add_argument("job", choices=sorted(BATCH_JOBS))
    r.add_argument("--tables", required=True)
    r.add_argument("--out")
    s = sub.add_parser("stream")
    s.add_argument("job")
    s.add_argument("--tables")
    s.add_argument("--socket", help="HOST:PORT of a text socket, for the text-line jobs")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--interval", type=float, default=None)
    s.add_argument("--timeout", type=float, default=None)
    s.add_argument("--bounds", help="historical price bounds table for the anomaly jobs")
    s.add_argument("--live", action="store_true",
                   help="publish windows as they fill, and again whenever they change")
    s.add_argument("--max-files-per-trigger", type=int, default=None,
                   help="bound the files read per micro-batch")
    args = parser.parse_args(argv)

    spark = build_session("quarry", args.master)
    if args.command == "words":
        run_words(spark, args.input, args.out_near, args.out_hist, args.prefix)
    elif args.command == "baskets":
        run_baskets(spark, args.reviews_csv, args.out, args.min_count, args.top)
    elif args.command == "ingest-reviews":
        ingest_reviews_csv(spark, args.reviews_csv, args.table)
    elif args.command == "ingest-stations":
        ingest_station_layouts(spark, args.table, args.a, args.b, args.c)
    elif args.command == "quarantine":
        stations.write_quarantine_split(read_table(spark, args.tables, "station_status"),
                                        read_table(spark, args.tables, "stations"),
                                        args.usable, args.quarantined)
    elif args.command == "explain":
        unwrap(BATCH_JOBS[args.job][0])(spark, args.tables).explain("formatted")
    elif args.command == "run":
        fn, how = BATCH_JOBS[args.job]
        result = unwrap(fn)(spark, args.tables)  # written to --out alone
        if args.out:
            _write(result, how, args.out)
        else:
            result.show(20, truncate=False)
    else:
        if not args.tables and not args.socket:
            parser.error("stream needs --tables or --socket")
        run_stream(spark, args.job, args.tables, args.out, args.checkpoint, args.interval,
                   args.timeout, args.max_files_per_trigger, args.socket, args.bounds,
                   args.live)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
