"""Harmonise trade records from three classifications and publish tables of net trade."""

import argparse
import logging
import sys
from collections.abc import Sequence

from tradeloom.classifications import SOURCES, DEFAULT_RULES, SourceRules
from tradeloom.operators.totals import reconcile
from tradeloom.plans import harmonisation, rebuild, summary, updates
from tradeloom.queries.catalog import QUERIES
from tradeloom.session import build_session
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import PartitionLayout, Outputs
from tradeloom.sources.reading import SchemaError
from tradeloom.streaming import feed, trade

LAYOUTS = {
    "reporter": PartitionLayout.BY_REPORTER,
    "flow": PartitionLayout.BY_FLOW,
    "year": PartitionLayout.BY_YEAR,
}

STREAMS = {
    "consolidated-trade": trade.consolidated_trade,
    "revised-totals": trade.revised_totals,
    "latest-revisions": feed.latest_revisions,
    "revision-activity": feed.revision_activity,
    "filing-sessions": feed.filing_sessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(args.master)
    try:
        _run(args, Inputs(spark, args.input), Outputs(spark, args.output, args.layout))
    except (SchemaError, FileNotFoundError, FileExistsError) as exc:
        print(f"tradeloom: {exc}", file=sys.stderr)
        return 1
    return 0


def _run(args: argparse.Namespace, inputs: Inputs, outputs: Outputs) -> None:
    match args.command:
        case "rebuild":
            rebuild.rebuild(
                inputs, outputs, args.years, _build_source_rules(args) or DEFAULT_RULES
            )
            rebuild.collect_table_stats(outputs).show(truncate=False)
        case "harmonise":
            harmonisation.harmonise(
                inputs, outputs, args.years, _build_source_rules(args) or DEFAULT_RULES
            )
        case "resume":
            years_per_step = args.years_per_step
            rules = _build_source_rules(args)
            processed_years = harmonisation.resume(
                inputs, outputs, args.years, years_per_step, rules
            )
            print("finished:", *processed_years or ["nothing"])
        case "summarise":
            summary.summarise(inputs, outputs)
        case "manifest":
            print("folders:", rebuild.publish_manifest(outputs).count())
        case "append-year":
            updates.append_year(inputs, outputs, args.year, args.revised)
            if outputs.fact("yrpc").exists():
                reconcile(summary.read_facts(outputs, [args.year])).show()
        case "refresh":
            processed_years = updates.refresh_revised_years(inputs, outputs, args.years)
            print("rebuilt:", *processed_years or ["nothing"])
        case "merge-revisions":
            updates.merge_revisions(inputs, outputs)
        case "ingest":
            updates.ingest_delivery(inputs.landing(), outputs, args.delivery)
        case "stream":
            stream = STREAMS[args.name](inputs, outputs, args.files_per_batch)
            stream.start(args.every).awaitTermination()
        case "query":
            QUERIES[args.name](inputs.spark, args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.set_defaults(input="", layout=PartitionLayout.BY_REPORTER)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, with_years: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("input", help="folder with the input tables")
        subparser.add_argument("output", help="root of the output tables")
        subparser.add_argument(
            "--layout",
            type=_parse_layout,
            default=PartitionLayout.BY_REPORTER,
            help="finest folder level: reporter (default), flow or year",
        )
        if with_years:
            subparser.add_argument(
                "--years", type=_years, help="FIRST-LAST (default 1962-2020)"
            )
            for source in SOURCES:
                span_help = f"FIRST-LAST in which {source} is used"
                subparser.add_argument(f"--{source}-years", type=_years, help=span_help)
            subparser.add_argument(
                "--strict-nulls",
                action="store_true",
                help="never let a null code match the conversion table's null key",
            )
        return subparser

    add_command(
        "rebuild", "harmonise and summarise, replacing all tables", with_years=True
    )
    add_command(
        "harmonise",
        "write the six-digit, staged and consolidated tables",
        with_years=True,
    )
    add_command(
        "summarise", "write the fact and dimension tables from the consolidated one"
    )
    add_command("merge-revisions", "keep a corrected copy of the raw tables")

    resume = add_command(
        "resume", "harmonise the years that no earlier run finished", with_years=True
    )
    resume.add_argument(
        "--years-per-step", type=int, default=harmonisation.YEARS_PER_STEP
    )

    refresh = add_command("refresh", "rebuild the stored years that revisions name")
    refresh.add_argument(
        "--years", type=_years, help="FIRST-LAST (default: the finished years)"
    )

    append = add_command("append-year", "add or replace one year of the stored tables")
    append.add_argument("year", type=int)
    append.add_argument(
        "--revised", action="store_true", help="apply the year's corrections too"
    )

    manifest = subparsers.add_parser(
        "manifest", help="store a list of a release's data folders"
    )
    manifest.add_argument("output", help="root of the release")

    ingest = add_command(
        "ingest", "load the landed delivery and quarantine its bad rows"
    )
    ingest.add_argument("delivery", help="name to store it under")

    stream = add_command("stream", "keep a table current while files arrive")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes' (default: stop once caught up)"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = subparsers.add_parser(
        "query", help="write the result of a ready-made query"
    )
    query.add_argument(
        "input", help="folder with the input tables, or the root of a release"
    )
    query.add_argument("output", help="new folder for the result")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    return parser


def _build_source_rules(args: argparse.Namespace) -> SourceRules | None:
    """Build source rules from the CLI arguments, or return None if none were specified."""
    years_by_source = {source: getattr(args, f"{source}_years") for source in SOURCES}
    spans = {
        source: (years[0], years[-1])
        for source, years in years_by_source.items()
        if years
    }
    return (
        SourceRules(spans, not args.strict_nulls)
        if spans or args.strict_nulls
        else None
    )


def _parse_layout(text: str) -> PartitionLayout:
    if text not in LAYOUTS:
        raise argparse.ArgumentTypeError(f"expected one of {', '.join(LAYOUTS)}")
    return LAYOUTS[text]


def _years(text: str) -> range:
    start, _, end = text.partition("-")
    end = end or start
    if not (start.isdecimal() and end.isdecimal() and int(start) <= int(end)):
        raise argparse.ArgumentTypeError("expected a year or a range such as 1962-2020")
    return range(int(start), int(end) + 1)
