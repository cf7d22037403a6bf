"""Command-line entry points for the batch jobs (run with ``spark-submit`` or ``python -m``).

Examples::

    spark-submit reviewscope/plans/cli.py combined-report s3://bucket/reviews.csv s3://bucket/out
    python -m reviewscope.plans.cli playtime-report /data/reviews.parquet --k 30 --min-reviews 1000

Inputs ending in ``.parquet`` are read as Parquet, anything else as headed review
CSV with the fixed schema (``--multiline`` for files whose text holds line feeds,
``--line-sep '\\n'`` for files whose text holds bare carriage returns).
"""

from __future__ import annotations

import argparse
import sys
import time

from reviewscope.session import build_session


def _reviews(spark, args):
    from reviewscope.plans.storage import load_reviews

    opts = {}
    if getattr(args, "multiline", False):
        opts["multiline"] = True
    if getattr(args, "line_sep", None):
        opts["line_sep"] = args.line_sep.encode().decode("unicode_escape")
    return load_reviews(spark, args.input, **opts)


def _show_or_write(rows, output: str | None, most: int) -> None:
    """Write the rows as headed CSV, or show the first ``most`` where no output is given."""
    if output:
        rows.write.mode("overwrite").option("header", "true").option("escape", '"').csv(output)
    else:
        rows.show(most, truncate=60)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="reviewscope")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, out_required=True):
        sp = sub.add_parser(name)
        sp.add_argument("input")
        sp.add_argument("output", nargs=None if out_required else "?")
        sp.add_argument("--multiline", action="store_true")
        sp.add_argument("--line-sep", help="what ends a record, such as '\\n' where texts hold bare carriage returns")
        return sp

    for name in ("combined-report", "playtime-report"):
        sp = job(name, out_required=name == "combined-report")
        sp.add_argument("--k", type=int, default=30)
        sp.add_argument("--min-reviews", type=int, default=1000)
    job("length-report")
    sp = job("game-length-study")
    sp.add_argument("--appids", type=int, nargs="+", required=True)
    sp.add_argument("--language", default="english")
    sp.add_argument("--lo", type=int, default=1)
    sp.add_argument("--hi", type=int, default=8000)
    job("dataset-profile", out_required=False)
    job("export-ingest")
    job("latest-versions")
    job("top-titles", out_required=False).add_argument("--k", type=int, default=15)
    job("preview", out_required=False).add_argument("--rows", type=int, default=5)
    job("file-inventory", out_required=False)
    job("upsert").add_argument("--delivery", required=True, help="names the delivery; one that was applied before changes nothing")
    sub.add_parser("compact", help="merge an upserted table's log into a snapshot").add_argument("table")
    sp = sub.add_parser("compact-stream", help="merge a stream's change folders into a snapshot")
    sp.add_argument("stream_output")
    sp.add_argument("--name", help="the running aggregate; without it, the latest reviews")
    for name in ("stream-aggregate", "stream-latest", "stream-ingest", "stream-alerts"):
        sp = sub.add_parser(name, help="run a stream over a landing folder of Parquet files")
        sp.add_argument("landing")
        sp.add_argument("output")
        sp.add_argument("checkpoint")
        if name == "stream-aggregate":
            sp.add_argument("--name", required=True, help="counts_by_game, length_histogram, language_counts or daily_counts")
        sp.add_argument("--files-per-batch", type=int, default=1)
        sp.add_argument("--keep-running", action="store_true", help="keep picking up new files instead of draining and stopping")
    args = p.parse_args(argv)

    from pyspark.sql import SparkSession

    owned = SparkSession.getActiveSession() is None
    spark = build_session(f"reviewscope-{args.job}")
    t0 = time.time()
    if args.job == "combined-report":
        from reviewscope.plans.reports import combined_report

        res = combined_report(_reviews(spark, args), args.output, args.k, args.min_reviews)
        res.filter("rank IS NOT NULL").orderBy("report", "rank").show(2 * args.k, truncate=False)
    elif args.job == "playtime-report":
        from reviewscope.plans.reports import playtime_report

        res = playtime_report(_reviews(spark, args), args.k, args.min_reviews)
        if args.output:
            res.write.mode("overwrite").option("header", "true").csv(args.output)
        res.orderBy("board", "rank").show(2 * args.k, truncate=False)
    elif args.job == "length-report":
        from reviewscope.plans.reports import length_report

        length_report(_reviews(spark, args), args.output)
    elif args.job == "game-length-study":
        from reviewscope.plans.study import game_length_study

        _, stats = game_length_study(_reviews(spark, args), args.appids, args.output, args.language, args.lo, args.hi)
        stats.orderBy("appid").show(len(args.appids), truncate=False)
    elif args.job == "dataset-profile":
        from pyspark.sql import functions as F

        from reviewscope.operators.profile import dataset_profile

        res = dataset_profile(_reviews(spark, args))
        if args.output:
            res.write.mode("overwrite").parquet(args.output)
        else:
            res = res.orderBy(F.desc("is_total"), "language").persist()
            res.show(res.count(), truncate=False)
    elif args.job == "export-ingest":
        from reviewscope.plans.ingest import ingest_records

        ingest_records(spark.read.parquet(args.input), args.output)
    elif args.job.startswith("stream-"):
        from reviewscope.streaming import jobs

        common = dict(files_per_batch=args.files_per_batch, available_now=not args.keep_running)
        if args.job == "stream-aggregate":
            q = jobs.start_aggregate_stream(spark, args.name, args.landing, args.output, args.checkpoint, **common)
        elif args.job == "stream-latest":
            q = jobs.start_latest_reviews_stream(spark, args.landing, args.output, args.checkpoint, **common)
        elif args.job == "stream-alerts":
            from reviewscope.streaming.alerts import start_score_alerts

            q = start_score_alerts(spark, args.landing, args.output, args.checkpoint, **common)
        else:
            q = jobs.start_export_stream(spark, args.landing, args.output, args.checkpoint, **common)
        q.awaitTermination()
    elif args.job == "latest-versions":
        from reviewscope.operators.versions import latest_review_versions

        latest_review_versions(_reviews(spark, args)).write.mode("overwrite").parquet(args.output)
    elif args.job == "top-titles":
        from reviewscope.operators.games import top_games_by_rows

        _show_or_write(top_games_by_rows(_reviews(spark, args), args.k), args.output, args.k)
    elif args.job == "preview":
        from reviewscope.operators.rows import limit_rows

        rows = limit_rows(_reviews(spark, args), args.rows, ["recommendationid", "timestamp_updated"])
        rows.printSchema()
        _show_or_write(rows, args.output, args.rows)
    elif args.job == "file-inventory":
        from reviewscope.sources.csv import file_inventory

        _show_or_write(file_inventory(spark, args.input).orderBy("file_path"), args.output, 1000)
    elif args.job == "upsert":
        from reviewscope.plans.upsert import upsert_reviews

        print(f"months applied: {len(upsert_reviews(_reviews(spark, args), args.output, args.delivery))}")
    elif args.job == "compact":
        from reviewscope.plans.upsert import compact

        print(f"snapshot: {compact(spark, args.table)}")
    elif args.job == "compact-stream":
        from reviewscope.streaming import jobs

        out = args.stream_output
        print(f"snapshot: {jobs.compact_aggregate(spark, args.name, out) if args.name else jobs.compact_latest_reviews(spark, out)}")
    print(f"{args.job} finished in {time.time() - t0:.2f} s")
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
