"""Screen card payments with Spark.

A TOPIC is kafka://HOST:PORT[/NAME][?OPTION=VALUE] or a folder of Parquet messages.
A TABLE is a jdbc: address (login in TXNRISK_DB_USER and TXNRISK_DB_PASSWORD) or a folder.
A job keeps its position in its --state folder and resumes from there when it is run again.
"""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from txnrisk import commands
from txnrisk.logs import configure_json_logging
from txnrisk.plans.catalog import PLANS
from txnrisk.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if problem := _find_argument_conflict(args):
        parser.error(problem)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    configure_json_logging(args.log_level)
    args.run(get_session(f"txnrisk {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "txnrisk", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "--log-level", choices=["INFO", "WARNING", "ERROR"], default="INFO"
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices.add_parser("plans", help="List the plans that report can run.")

    def command(
        run: Callable, *options: Callable[[ArgumentParser], None], **paths: str
    ) -> None:
        added = choices.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name, kind in paths.items():
            added.add_argument(f"--{name}", required=True, metavar=kind)
        for add_options in options:
            add_options(added)

    stream = {"source": "TOPIC", "state": "FOLDER"}
    command(commands.synthesize, _sizing, target="FOLDER")
    command(commands.publish, _commit, _counting, source="PARQUET", target="TOPIC")
    command(commands.rescore, _commit, _scoring, source="PARQUET", target="TOPIC")
    command(commands.detect, _pace, _isolation, _scoring, **stream, target="TOPIC")
    command(commands.replay, _scoring, state="FOLDER", target="TOPIC")
    command(commands.load, _pace, _table_kind, **stream, target="TABLE")
    command(commands.receipts, _pace, _export, **stream)
    command(
        commands.screen,
        _pace,
        _isolation,
        _scoring,
        **stream,
        alerts="TOPIC",
        target="TABLE",
    )
    command(commands.counters, state="FOLDER")
    command(commands.watch, _job, _pace, _export, _rules, **stream)
    command(
        commands.train, _cutoff, source="PARQUET", labels="PARQUET", target="FOLDER"
    )
    command(
        commands.backfill, _scoring, source="PARQUET", table="PARQUET", target="FOLDER"
    )
    command(commands.compact, table="PARQUET", target="FOLDER")
    command(commands.report, _plan, data="FOLDER")
    return parser


def _find_argument_conflict(args: Namespace) -> str | None:
    """What is wrong with arguments that each look fine on their own, if anything."""
    if getattr(args, "window_seconds", 1) <= 0:
        return "--window-seconds must be positive"
    if getattr(args, "export", None) and args.every:
        return "--export needs a job that stops, so not --every"
    if args.command == "watch" and args.job in commands.HISTORY_JOBS and not args.data:
        return f"{args.job} needs --data"
    if args.command == "load" and args.row_per == "message" and args.existing:
        return "--existing needs --row-per alert or window"
    if (
        args.command == "load"
        and args.row_per != "message"
        and args.target.startswith("jdbc:")
    ):
        return "a database table has a row per message"
    return None


def _sizing(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, required=True)
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument(
        "--users", type=int, help="size of the user pool; default: one per row"
    )


def _commit(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--commit", default=uuid4().hex, help="a folder takes each name only once"
    )


def _counting(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state", metavar="FOLDER", help="of the flow that counts these messages"
    )


def _pace(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 seconds'; default: stop once caught up",
    )


def _export(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export", metavar="FOLDER", help="once caught up, copy the result here"
    )


def _cutoff(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="an arrival time in UTC",
    )


def _isolation(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--isolate-failures",
        action="store_true",
        help="quarantine a failed batch and carry on",
    )


def _rules(parser: ArgumentParser) -> None:
    rules = parser.add_argument_group("rules")
    for field in commands.RULE_SETTINGS:
        name = "--" + field.name.replace("_", "-")
        rules.add_argument(
            name, type=field.type, default=field.default, help="default %(default)s"
        )


def _scoring(parser: ArgumentParser) -> None:
    _rules(parser)
    parser.add_argument(
        "--approximate", action="store_true", help="estimate the country count"
    )


def _table_kind(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--row-per",
        choices=["message", "alert", "window"],
        default="message",
        help="keep every message, every distinct alert, or one merged row per user and window",
    )
    parser.add_argument(
        "--existing", metavar="PARQUET", help="alerts that a new table starts with"
    )
    parser.add_argument(
        "--count-batches", action="store_true", help="keep counts per batch_no"
    )


def _job(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=[*commands.TOPIC_JOBS, *commands.HISTORY_JOBS])
    needed_by = ", ".join(commands.HISTORY_JOBS)
    parser.add_argument(
        "--data", metavar="FOLDER", help=f"the tables needed by {needed_by}"
    )
    parser.add_argument(
        "--end-of-input",
        action="store_true",
        help="the source folder will get no more messages",
    )


def _plan(parser: ArgumentParser) -> None:
    parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    parser.add_argument(
        "--target", metavar="FOLDER", help="write the result instead of showing it"
    )
    parser.add_argument(
        "--run-name", metavar="NAME", help="repeat a name to resume that run"
    )
