"""Run the jobs from the command line.

A topic is kafka://host:port/name, lines:FOLDER (one raw payload per line), parquet:FOLDER,
or a FOLDER of JSON rows.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from wordwake.jobs import archives, counts, keywords, serving
from wordwake.operators.expiry import COUNT_TTL_SECONDS
from wordwake.operators.keywords import list_typed_keywords
from wordwake.operators.ranking import TOP
from wordwake.plans.catalog import QUERIES
from wordwake.session import build_session
from wordwake.sources.archive import Archive
from wordwake.sources.count_tables import ExpiringCountTables, open_counts
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.schemas import ARCHIVED_POSTS, FLAT_POSTS, KEYWORD_REQUESTS
from wordwake.sources.text_files import read_stop_list
from wordwake.sources.topics import holds_json_lines, open_topic
from wordwake.streaming import feed, tracking
from wordwake.streaming.chain import ReportChain
from wordwake.streaming.keywords import register_requests
from wordwake.streaming.runner import StreamOptions, await_queries


def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish posts from the feed and quarantine all other messages."""
    posts_topic = open_topic(args.posts)
    quarantine_topic = open_topic(args.set_aside, feed.QUARANTINED_MESSAGES)
    await_queries(
        feed.collect(
            spark,
            open_topic(args.feed),
            _build_stream_options(args),
            posts=posts_topic,
            set_aside=quarantine_topic,
        )
    )


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the feed and publish each post once."""
    outputs = {
        "posts": open_topic(args.posts),
        "corrections": args.corrections and open_topic(args.corrections),
    }
    await_queries(
        feed.pass_on_once(
            spark, open_topic(args.feed), _build_stream_options(args), **outputs
        )
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic's new messages to an archive partitioned by day."""
    await_queries(
        feed.archive(
            spark,
            open_topic(args.feed),
            _build_stream_options(args),
            folder=args.output,
        )
    )


def purge(spark: SparkSession, args: Namespace) -> None:
    """Purge deleted posts from an archive and print the superseded files, which must be deleted manually."""
    message_archive = Archive(spark, args.archive)
    message_archive.purge()
    for name in message_archive.retired_files():
        print(f"{args.archive.rstrip('/')}/{name}")


def clean(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory tree of raw JSON Lines posts to flat posts."""
    report = archives.clean_archive(spark, args.input, args.output)
    print(f"kept {report.lines_kept} of {report.lines_read} lines")


def subset(spark: SparkSession, args: Namespace) -> None:
    """Copy posts containing any of the given words. Lines are copied verbatim between JSON folders."""
    source = open_topic(args.posts, FLAT_POSTS)
    output = open_topic(args.output, FLAT_POSTS)
    if holds_json_lines(source) and holds_json_lines(output):
        report = archives.extract_matching_lines(
            spark, args.words, source.path, output.path
        )
        print(f"kept {report.lines_kept} of {report.lines_read} lines")
    else:
        archives.extract_subset(spark, args.words, source, output)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a Parquet archive of nested posts, deduplicated and partitioned by post date."""
    print(
        *archives.compact_archive(
            spark.read.schema(ARCHIVED_POSTS).parquet(args.input), args.output
        ).locations()
    )


def submit(spark: SparkSession, args: Namespace) -> None:
    """Submit a request to track the given keywords."""
    keywords.submit(
        spark, " ".join(args.words), open_topic(args.requests, KEYWORD_REQUESTS)
    )


def register(spark: SparkSession, args: Namespace) -> None:
    """Ingest requests from the keyword topic into the registry."""
    requests_topic = open_topic(args.requests, KEYWORD_REQUESTS)
    registry = KeywordRegistry(spark, args.registry)
    await_queries(
        register_requests(
            spark, requests_topic, _build_stream_options(args), registry=registry
        )
    )


def typed_words(spark: SparkSession, args: Namespace) -> None:
    """List the keywords entered by users since the last reset."""
    for entry in (
        list_typed_keywords(KeywordRegistry(spark, args.registry).entries())
        .orderBy("entry_no")
        .toLocalIterator()
    ):
        print(entry.entry_no, entry.word)


def reset(spark: SparkSession, args: Namespace) -> None:
    """Stop tracking all keywords. Existing counts are retained."""
    keywords.reset_at(
        KeywordRegistry(spark, args.registry), args.at or datetime.now(timezone.utc)
    )


def expand(spark: SparkSession, args: Namespace) -> None:
    """Submit the top co-occurring terms of user-entered keywords as additional keywords."""
    tables = open_counts(spark, args.counts)
    registry = KeywordRegistry(spark, args.registry)
    serving.expand_tracked_keywords(
        tables,
        registry,
        open_topic(args.requests, KEYWORD_REQUESTS),
        args.hops,
        args.top,
        args.at,
    )


def track_raw(spark: SparkSession, args: Namespace) -> None:
    """Maintain cumulative hashtag and place counts from raw JSON posts."""
    source = open_topic(args.feed)
    registry = KeywordRegistry(spark, args.registry)
    options = _build_stream_options(args)
    await_queries(
        tracking.track_raw(
            spark,
            source,
            options,
            registry=registry,
            output=args.counts,
            ranked=args.ranked,
        )
    )


def track_clean(spark: SparkSession, args: Namespace) -> None:
    """Maintain word and place counts from flat posts, expiring idle counts after a TTL."""
    source = open_topic(args.posts, FLAT_POSTS)
    registry = KeywordRegistry(spark, args.registry)
    stop_list = read_stop_list(spark, args.stop_list)
    tables = ExpiringCountTables(spark, args.counts, args.ttl)
    await_queries(
        tracking.track_clean(
            spark,
            source,
            _build_stream_options(args),
            registry=registry,
            stop=stop_list,
            tables=tables,
        )
    )


def clear_counts(spark: SparkSession, args: Namespace) -> None:
    """Truncate both count tables. Tracked keywords are retained."""
    open_counts(spark, args.counts).recreate()


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Drop the cumulative count tables and backfill them for the tracked keywords from stored flat posts."""
    posts_df = open_topic(args.posts, FLAT_POSTS).read(spark)
    keywords_df = KeywordRegistry(spark, args.registry).tracked_words()
    counts.rebuild(
        posts_df, keywords_df, read_stop_list(spark, args.stop_list), args.counts
    )


def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on new feed messages to produce the top-ten report."""
    keywords_df = KeywordRegistry(spark, args.registry).tracked_words()
    stop_list = read_stop_list(spark, args.stop_list)
    ReportChain(keywords_df, stop_list, args.output).run(
        open_topic(args.feed), StreamOptions(args.checkpoint, args.intake_cap)
    )


def top(spark: SparkSession, args: Namespace) -> None:
    """Show the top co-occurring terms and places for a keyword."""
    ranked_df = serving.lookup_keyword(
        open_counts(spark, args.counts), args.word, args.top, args.at
    )
    ranked_df.orderBy("kind", "rank").show(2 * args.top, truncate=False)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the results page JSON for user-entered keywords and print its location."""
    tables = open_counts(spark, args.counts)
    registry = KeywordRegistry(spark, args.registry)
    print(*serving.report(tables, registry, args.output, args.top, args.at).locations())


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a dataset folder."""
    result_df = QUERIES[args.name].run(spark, args.input)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(
        args.checkpoint, args.intake_cap, args.interval, args.files_per_batch
    )


_ARGUMENTS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "word": {"help": "a keyword, exactly as it was entered"},
    "words": {"nargs": "+"},
    "--feed": {"required": True, "help": "topic of raw messages"},
    "--posts": {"required": True, "help": "topic of posts"},
    "--set-aside": {"required": True, "help": "topic for notices and broken messages"},
    "--corrections": {
        "help": "topic for deliveries that turn out to be earlier than the one passed on"
    },
    "--requests": {"required": True, "help": "topic of keyword requests"},
    "--registry": {"required": True, "help": "folder of the keyword registry"},
    "--counts": {"required": True, "help": "folder of the count tables"},
    "--archive": {"required": True, "help": "folder that the archive command writes"},
    "--input": {"required": True, "help": "folder to read"},
    "--output": {"required": True, "help": "where to write"},
    "--checkpoint": {"required": True, "help": "folder for the job's restart state"},
    "--intake-cap": {"type": int, "help": "most messages in one batch"},
    "--files-per-batch": {
        "type": int,
        "help": "most files of a folder to take up at once",
    },
    "--ranked": {
        "action": "store_true",
        "help": "keep ranked views up to date, for lookups to read",
    },
    "--interval": {
        "help": "keep running, with a batch this often (such as '5 seconds'); else stop when caught up"
    },
    "--stop-list": {
        "help": "file with one stop word per line (default: common English words)"
    },
    "--ttl": {
        "type": int,
        "default": COUNT_TTL_SECONDS,
        "help": "idle seconds after which a count lapses",
    },
    "--top": {"type": int, "default": TOP, "help": "items per keyword"},
    "--hops": {
        "type": int,
        "help": "start from all tracked words and go this many hops",
    },
    "--at": {
        "type": _utc_time,
        "help": "ISO time, in UTC unless it says otherwise (default: now)",
    },
    "--save": {
        "help": "write the result to this new Parquet folder and do not show it"
    },
}

_STREAMING_FLAGS = "--checkpoint --intake-cap --files-per-batch --interval"
_COMMANDS = {
    collect: f"--feed --posts --set-aside {_STREAMING_FLAGS}",
    dedupe: f"--feed --posts --corrections {_STREAMING_FLAGS}",
    archive: f"--feed --output {_STREAMING_FLAGS}",
    purge: "--archive",
    clean: "--input --output",
    subset: "--posts --output words",
    compact: "--input --output",
    submit: "--requests words",
    register: f"--requests --registry {_STREAMING_FLAGS}",
    typed_words: "--registry",
    reset: "--registry --at",
    expand: "--counts --registry --requests --top --hops --at",
    track_raw: f"--feed --registry --counts --ranked {_STREAMING_FLAGS}",
    track_clean: f"--posts --registry --counts --stop-list --ttl {_STREAMING_FLAGS}",
    clear_counts: "--counts",
    rebuild: "--posts --registry --counts --stop-list",
    chain: "--feed --registry --output --stop-list --checkpoint --intake-cap",
    top: "--counts --top --at word",
    report: "--counts --registry --output --top --at",
    query: "--input --save name",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="wordwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("wordwake").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)
