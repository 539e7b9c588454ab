"""Command line for the scheduled jobs: ``python -m tradelake``, the ``tradelake`` command.

On a cluster: ``spark-submit --py-files tradelake.whl tradelake/cli.py <command> ...``.

Ingests and backfills read ``--tables``, the folder holding the raw tables, and write
below ``--lake``.  ``report`` and ``history`` read what they landed there, or ``--tables``
if given.  ``catch-up`` runs the backfills, reports the dates now complete and redoes their
months' histories.  Dates are ISO dates.

    python -m tradelake ingest-trades   --tables T --lake L --date 2020-10-30
    python -m tradelake ingest-quotes   --tables T --lake L --date 2020-10-30
    python -m tradelake ingest-trades   --jdbc-url U --jdbc-table broker_transaction \
                                        --jdbc-option user=... --lake L --date 2020-10-30
    python -m tradelake backfill-trades --tables T --lake L
    python -m tradelake backfill-quotes --tables T --lake L --floor 2020-05-22
    python -m tradelake report          --lake L [--tables T] [--date D | --from D1 --to D2 | --all]
    python -m tradelake history         --lake L [--tables T] --period 2020-10 [--append]
    python -m tradelake history         --lake L --period 2020 --from-published
    python -m tradelake catch-up        --tables T --lake L --floor 2020-05-22
    python -m tradelake stream          --inbox I --lake L --job reports [--once]

``stream`` watches ``--inbox`` for new ``broker_trades*.parquet`` and
``daily_quotes*.parquet`` files and keeps one of the lake's datasets current:
``trades``, ``quotes``, ``reports``, ``histories`` or ``late-rows``.  Progress is kept under
``<lake>/streams/<job>``, so a stopped stream resumes where it left off.

Lake layout below ``--lake``: ``raw/broker_trades``, ``raw/daily_quotes``,
``quarantine/daily_quotes``, ``reports/daily`` and ``reports/history``, each
partitioned by ``trade_date``.  What streams land has folders of its own below ``streamed``.  Backfills compare the source with a listing of
the raw lake taken when the job starts.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tradelake.operators.history import in_period
from tradelake.operators.report import daily_report, daily_reports
from tradelake.plans import ingest, publish
from tradelake.plans.catch_up import catch_up_histories
from tradelake.schemas import DAILY_REPORT, QUOTES, TRADES
from tradelake.sources import jdbc, tables
from tradelake.sources.lake import read_lake
from tradelake.sources.listing import list_lake
from tradelake.streaming import histories
from tradelake.streaming import jobs as streams


def _paths(lake: str) -> dict[str, str]:
    root = lake.rstrip("/")
    return {
        "trades": f"{root}/raw/broker_trades",
        "streamed_trades": f"{root}/streamed/broker_trades",
        "streamed_quotes": f"{root}/streamed/daily_quotes",
        "streamed_quarantine": f"{root}/streamed/quarantine/daily_quotes",
        "streamed_reports": f"{root}/streamed/reports/daily",
        "streamed_histories": f"{root}/streamed/reports/history_versions",
        "quotes": f"{root}/raw/daily_quotes",
        "quarantine": f"{root}/quarantine/daily_quotes",
        "daily": f"{root}/reports/daily",
        "history": f"{root}/reports/history",
        "late_rows": f"{root}/reports/late_rows",
        "streams": f"{root}/streams",
    }


def _without_scheme(path: str) -> str:
    """``hdfs://host/x`` or ``file:/x`` -> ``/x``, as in lake listings."""
    if "://" in path:
        rest = path.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _listing(spark: SparkSession, paths: dict[str, str]):
    listing = list_lake(spark, paths["trades"]).unionByName(list_lake(spark, paths["quotes"]))
    roots = {"broker_trades": _without_scheme(paths["trades"]), "daily_quotes": _without_scheme(paths["quotes"])}
    return listing, roots


def _stream(spark: SparkSession, args, paths: dict[str, str]):
    state = f"{paths['streams']}/{args.job}"
    trigger = {"available_now": args.once, "interval": args.interval}
    trades = streams.stream_table(spark, args.inbox, "broker_trades")
    quotes = streams.stream_table(spark, args.inbox, "daily_quotes")
    if args.job == "trades":
        return streams.land_trades(trades, paths["streamed_trades"], f"{state}/checkpoint", **trigger)
    if args.job == "quotes":
        return streams.maintain_quotes(
            quotes, paths["streamed_quotes"], paths["streamed_quarantine"], f"{state}/arrivals", f"{state}/checkpoint", **trigger
        )
    if args.job == "reports":
        reports = paths["streamed_reports"]
        return streams.maintain_reports(trades, quotes, reports, f"{state}/arrivals", f"{state}/checkpoint", **trigger)
    if args.job == "histories":
        return histories.maintain_histories(trades, quotes, paths["streamed_histories"], f"{state}/checkpoint", **trigger)
    return streams.count_late_rows(trades, paths["late_rows"], f"{state}/checkpoint", **trigger)


def run(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest-trades", "ingest-quotes", "backfill-trades", "backfill-quotes", "catch-up", "report", "history"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=name.startswith("backfill") or name == "catch-up")
        p.add_argument("--lake", required=True)
        if name in ("ingest-trades", "ingest-quotes"):
            p.add_argument("--date", required=True, type=dt.date.fromisoformat)
            p.add_argument("--jdbc-url", help="read the day from a database table")
            p.add_argument("--jdbc-table")
            p.add_argument("--jdbc-date-column", default="trade_date")
            p.add_argument("--jdbc-option", action="append", default=[], help="key=value, repeatable")
            p.add_argument(
                "--jdbc-column", action="append", default=[], help="declared=source name of a column, repeatable"
            )
        if name in ("backfill-quotes", "catch-up"):
            p.add_argument("--floor", default="2020-05-22", type=dt.date.fromisoformat)
        if name == "report":
            p.add_argument("--date", type=dt.date.fromisoformat)
            p.add_argument("--from", dest="first", type=dt.date.fromisoformat, help="first date of a range")
            p.add_argument("--to", dest="last", type=dt.date.fromisoformat, help="last date of a range")
            p.add_argument("--all", action="store_true")
        if name == "history":
            p.add_argument("--period", required=True)
            p.add_argument("--append", action="store_true")
            p.add_argument(
                "--from-published", action="store_true", help="read the published daily reports instead of --tables"
            )
    p = sub.add_parser("stream")
    p.add_argument("--inbox", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--job", required=True, choices=["trades", "quotes", "reports", "histories", "late-rows"])
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--interval", default=streams.DEFAULT_INTERVAL)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tradelake {args.command}").getOrCreate()
    paths = _paths(args.lake)
    if args.command == "stream":
        _stream(spark, args, paths).awaitTermination()
        spark.stop()
        return
    if args.command in ("ingest-trades", "ingest-quotes") and args.jdbc_url:
        schema = TRADES if args.command == "ingest-trades" else QUOTES
        options = dict(item.split("=", 1) for item in args.jdbc_option)
        names = dict(item.split("=", 1) for item in args.jdbc_column)
        pinned = None if names else schema
        raw = jdbc.read_days(spark, args.jdbc_url, args.jdbc_table, options, [args.date], args.jdbc_date_column, pinned)
        trades = quotes = tables.conform(raw, schema, names)
    elif args.tables:
        trades = tables.trades(spark, args.tables)
        quotes = tables.quotes(spark, args.tables)
    elif args.command in ("report", "history"):
        # Reports join both inputs by date, so only dates landed for both have rows.
        trades = read_lake(spark, paths["trades"], TRADES)
        quotes = read_lake(spark, paths["quotes"], QUOTES)
    else:
        parser.error("give --tables or --jdbc-url")
    if args.command == "ingest-trades":
        ingest.ingest_trades_day(trades, args.date, paths["trades"])
    elif args.command == "ingest-quotes":
        ingest.ingest_quotes_day(quotes, args.date, paths["quotes"], paths["quarantine"])
    elif args.command == "backfill-trades":
        listing, roots = _listing(spark, paths)
        ingest.backfill_trades(trades, listing, roots, paths["trades"])
    elif args.command == "backfill-quotes":
        listing, roots = _listing(spark, paths)
        ingest.backfill_quotes(quotes, listing, roots, paths["quotes"], paths["quarantine"], args.floor)
    elif args.command == "catch-up":
        listing, roots = _listing(spark, paths)
        raw = paths["trades"], paths["quotes"], paths["quarantine"]
        catch_up_histories(trades, quotes, listing, roots, *raw, paths["daily"], paths["history"], args.floor)
    elif args.command == "report":
        ranged = args.first is not None or args.last is not None
        if [args.all, args.date is not None, ranged].count(True) != 1:
            parser.error("give one of --date, --from/--to or --all")
        if args.all:
            report = daily_reports(trades, quotes)
        elif args.date is not None:
            report = daily_report(trades, quotes, args.date)
        else:
            first, last = args.first or dt.date.min, args.last or dt.date.max
            in_range = F.col("trade_date").between(F.lit(first), F.lit(last))
            report = daily_reports(trades.where(in_range), quotes.where(in_range))
        if args.date is not None:
            days = [args.date]
        else:
            # Stored dates that have no rows any more are emptied too.
            days = ingest.settled_dates(read_lake(spark, paths["daily"], DAILY_REPORT))
            days = [d for d in days if (args.first or d) <= d <= (args.last or d)]
        publish.publish_reports(report, paths["daily"], days=days)
    elif args.command == "history":
        if args.from_published:
            stored = read_lake(spark, paths["daily"], DAILY_REPORT)
        else:
            stored = daily_reports(trades, quotes)
        publish.publish_history(in_period(stored, args.period), paths["history"], args.period, append=args.append)
    spark.stop()


if __name__ == "__main__":
    run()
