"""Command-line interface: ``python -m postloom <command>``. Accepts any Hadoop-compatible path."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postloom.graph.recommend import recommend_from_dump
from postloom.operators.links import count_urls
from postloom.plans import reports
from postloom.session import build_session
from postloom.sources.feed import read_posts
from postloom.sources.word_list import read_word_list
from postloom.streaming import ingest, leaderboards, service


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, report in reports().items():
            print(f"{name:36}{inspect.getdoc(report)}")
        return
    if args.command == "report":
        args.options = _parse_report_options(parser, args)
    args.run(spark or build_session(), args)


def print_rows(rows: DataFrame) -> None:
    """Print all rows in order and without truncation, fetching one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")
    print(flush=True)


def _write_or_print(rows: DataFrame, output_path: str | None) -> None:
    if output_path:
        rows.write.parquet(output_path)
    else:
        print_rows(rows)


def _run_hashtags(spark: SparkSession, args: argparse.Namespace) -> None:
    service.watch_hashtags(
        spark, args.feed, args.out, args.seconds, args.sample, print_rows
    )


def _run_negativity(spark: SparkSession, args: argparse.Namespace) -> None:
    service.watch_negative_words(
        spark,
        args.feed,
        args.word_list,
        args.out,
        args.seconds,
        args.sample,
        print_rows,
    )


def _run_top_url(spark: SparkSession, args: argparse.Namespace) -> None:
    posts = service.read_post_stream(spark, args.feed, args.sample)
    leaderboards.url_leaderboard(posts, args.out, on_update=print_rows).run(
        args.seconds
    )


def _run_top_liked(spark: SparkSession, args: argparse.Namespace) -> None:
    posts = service.read_post_stream(spark, args.feed, args.sample)
    leaderboards.liked_post_leaderboard(posts, args.out, on_update=print_rows).run(
        args.seconds
    )


def _read_source_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = dict(option.split("=", 1) for option in args.option)
    return (
        spark.readStream.format(args.format)
        .options(**options)
        .load()
        .selectExpr("string(value) AS line")
    )


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.land_lines(_read_source_lines(spark, args), args.out).run(args.seconds)


def _run_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    lexicon = read_word_list(spark, args.word_list)
    service.run_live_service(
        _read_source_lines(spark, args), lexicon, args.out, args.seconds, print_rows
    )


def _run_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_print(count_urls(read_posts(spark, args.capture)), args.save)


def _run_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_print(recommend_from_dump(spark, args.dump, args.screen_name), args.save)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_print(
        reports()[args.name](spark, args.data_dir, **args.options), args.save
    )


def _parse_report_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, str]:
    report_params = inspect.signature(reports()[args.name]).parameters
    if "screen_name" in report_params and not args.screen_name:
        parser.error(f"{args.name} needs --screen-name")
    options = {
        name: value for name in ("out", "screen_name") if (value := getattr(args, name))
    }
    for name in options.keys() - report_params.keys():
        parser.error(f"{args.name} takes no --{name.replace('_', '-')}")
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postloom", description="Analytics for social posts and follow graphs."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_batch_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        command.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of printing it",
        )
        return command

    def add_streaming_command(
        name: str, handler, summary: str, seconds: int
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler, seconds=seconds)
        command.add_argument(
            "--out",
            required=True,
            help="folder for the results and checkpoint; reuse it to resume",
        )
        duration = command.add_mutually_exclusive_group()
        duration.add_argument(
            "--seconds",
            type=float,
            default=seconds,
            help=f"how long to run (default {seconds})",
        )
        duration.add_argument(
            "--drain",
            dest="seconds",
            action="store_const",
            const=None,
            help="run until the present input is used up",
        )
        return command

    def add_feed_command(
        name: str, handler, summary: str, seconds: int
    ) -> argparse.ArgumentParser:
        command = add_streaming_command(name, handler, summary, seconds)
        command.add_argument("feed", help="growing folder of JSON-lines files")
        command.add_argument("--sample", help="infer the post schema from this file")
        return command

    def add_source_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        command = add_streaming_command(
            name, handler, summary, service.LONG_RUN_SECONDS
        )
        command.add_argument(
            "--format",
            default="text",
            help="Spark stream source whose value column holds the lines",
        )
        command.add_argument(
            "--option",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="such as path=FOLDER",
        )
        return command

    add_feed_command(
        "hashtags",
        _run_hashtags,
        "keep the live top 20 hashtags",
        service.SHORT_RUN_SECONDS,
    )
    add_feed_command(
        "top-url",
        _run_top_url,
        "keep the most mentioned URL",
        service.SHORT_RUN_SECONDS,
    )
    add_feed_command(
        "top-liked",
        _run_top_liked,
        "keep the live top 20 posts by likes",
        service.SHORT_RUN_SECONDS,
    )
    negativity = add_feed_command(
        "negativity",
        _run_negativity,
        "keep live counts of negative words",
        service.LONG_RUN_SECONDS,
    )
    negativity.add_argument("word_list", help="CSV file of id,word")
    add_source_command(
        "land", _run_land, "land a stream of lines as files of at most 1,000 lines"
    )
    serve = add_source_command(
        "serve",
        _run_serve,
        "land a stream of lines and keep all leaderboards from the files",
    )
    serve.add_argument("word_list", help="CSV file of id,word")

    add_batch_command(
        "urls", _run_urls, "rank every URL of a stored capture"
    ).add_argument("capture", help="JSON-lines file or folder")
    recommend = add_batch_command(
        "recommend",
        _run_recommend,
        "recommend 20 users by the friends that they share with one user",
    )
    recommend.add_argument("dump", help="user dump file or folder")
    recommend.add_argument("screen_name")
    report = add_batch_command(
        "report", _run_report, "run a named report over a folder of tables"
    )
    report.add_argument(
        "name", choices=list(reports()), metavar="name", help="see the command list"
    )
    report.add_argument("data_dir")
    report.add_argument(
        "--out", help="where a report that stores a table or model keeps it"
    )
    report.add_argument("--screen-name", help="the user, for a report about one")
    commands.add_parser("list", help="list the named reports")
    return parser
