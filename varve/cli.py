"""The command line. Every command prints its result as JSON lines, or writes them to `--output`."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.errors import (
    DataQualityError,
    InvalidRequestError,
    MissingInputError,
    VarveError,
)
from varve.flights import reports
from varve.flights.audits import count_rows_per_file
from varve.flights.bronze import Landing
from varve.flights.questions import answer_questions, select_first_tables
from varve.flights.tables import DOMAIN, GOLD_TABLES, SILVER_TABLES, WIDE
from varve.governance.documentation import audit_tables
from varve.governance.lineage import get_recent_edges
from varve.governance.quality_log import get_latest_results
from varve.lake.catalog import list_table_columns
from varve.lake.discovery import describe_datasets, register_datasets
from varve.lake.export import export_json, to_json_lines
from varve.lake.lake import Lake
from varve.lake.runs import Run, utc_now
from varve.lake.sql import DEFAULT_ROW_CAP, MAX_ROW_CAP, run_query
from varve.lake.versions import VersionedTable
from varve.operators.frames import union_all, union_labelled
from varve.operators.profile import describe_numeric
from varve.plans import flight_updates, flights, quotes
from varve.plans.quote_gates import (
    LOADED,
    apply_delivery,
    find_bronze_failures,
    find_raw_failures,
    run_with_gates,
)
from varve.queries import QUERIES, public_functions
from varve.quotes.bronze import quality_counts
from varve.quotes.candles import DAILY, parse_prefixes, filter_by_prefixes
from varve.quotes.datasets import gold_dataset, read_latest_bronze, register_temp_views
from varve.quotes.explorer import (
    MAX_CANDLES,
    CandleWindow,
    look_up_candles,
    published_tickers,
    search_tickers,
)
from varve.quotes.gate_audits import audit_bronze, audit_raw
from varve.quotes.indicators import price_indicators
from varve.quotes.raw import Delivery
from varve.quotes.years import require_years, year_range
from varve.scratch import checkpoint, temporary_scratch
from varve.session import build_session
from varve.sources.inferred_csv import read_csv_inferred

Arguments = argparse.Namespace

REPORTS = public_functions(reports)
FLIGHT_LAYERS = {
    "silver": (flights.rebuild_silver, SILVER_TABLES),
    "gold": (flights.rebuild_gold, GOLD_TABLES),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 0, 1 for a failure, or 3 for bad data, which no retry will fix."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        with temporary_scratch(spark):
            _output_result(args.run(spark, args), args.output)
    except VarveError as error:
        print(f"varve: {error}", file=sys.stderr)
        return 3 if isinstance(error, DataQualityError) else 1
    return 0


def load_quotes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a range of yearly quote files through the gates into Bronze, Silver and Gold."""
    lake = Lake(spark, args.lake)
    run = Run.start(args.run_id)
    years = year_range(*args.years)
    delivery = Delivery.from_folder(
        spark, args.raw, years, args.loaded_at or run.started_at
    )
    if args.no_gates:
        if args.prefixes or args.no_gold:
            raise InvalidRequestError("A run without gates builds all of Gold.")
        require_years(years, delivery.listed_years(), "raw")
        return quotes.run_without_gates(lake, delivery.lines, run, years)
    return _require_all_loaded(
        run_with_gates(
            lake, delivery, run, *args.years, args.prefixes, build_gold=not args.no_gold
        )
    )


def update_quotes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a delivery of any years to a lake. A year that fails a gate keeps its quotes, and Gold then stays."""
    run = Run.start(args.run_id)
    delivery = Delivery.from_folder(
        spark, args.raw, None, args.loaded_at or run.started_at
    )
    if not delivery.listed_years():
        raise MissingInputError(f"There are no quote files in {args.raw}.")
    return _require_all_loaded(apply_delivery(Lake(spark, args.lake), delivery, run))


def audit_quotes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how each year of a raw folder, of a lake's Bronze or of both fares at its gate. Nothing is changed."""
    audits = [audit_raw(spark, args.raw, *args.years)] if args.raw else []
    audits += [audit_bronze(Lake(spark, args.lake), *args.years)] if args.lake else []
    if not audits:
        raise InvalidRequestError("Give --raw, --lake or both.")
    if args.findings:
        for gate in audits:
            export_json(gate.findings, f"{args.findings}/{gate.gate}")
    summary = union_all(gate.summary() for gate in audits)
    if not all(gate.passed for gate in audits):
        _output_result(summary, args.output)
        raise DataQualityError(
            "; ".join(problem for gate in audits for problem in gate.problems())
        )
    return summary


def check_raw(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the structure of a range of yearly quote files without loading them, and list the files."""
    years = year_range(*args.years)
    delivery = Delivery.from_folder(spark, args.raw, years, utc_now())
    require_years(years, delivery.listed_years(), "raw")
    _require_no_failures(find_raw_failures(delivery), "raw_failed")
    return delivery.files.select("source_file").orderBy("source_file")


def check_bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the keys and prices of the newest stored Bronze snapshots of a range of years, and show the counts."""
    counts = checkpoint(
        quality_counts(
            read_latest_bronze(Lake(spark, args.lake), year_range(*args.years))
        )
    )
    _require_no_failures(find_bronze_failures(counts), "bronze_failed")
    return counts.orderBy("year")


def build_quotes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild Silver quote years from their newest stored Bronze snapshots."""
    lake = Lake(spark, args.lake)
    _require_no_failures(
        quotes.load_silver(lake, Run.start(args.run_id), year_range(*args.years)),
        "refused",
    )
    return quotes.layer_summary(lake)


def build_candles(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild Gold candles from the stored Silver quotes."""
    lake = Lake(spark, args.lake)
    quotes.load_gold(lake, Run.start(args.run_id), args.prefixes)
    return quotes.layer_summary(lake)


def load_flights(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load landed flight and registry files through all layers, and list the files."""
    lake = Lake(spark, args.lake)
    landing = Landing.from_folder(spark, args.landing, dict(args.rename))
    flights.run_all(lake, landing, Run.start(args.run_id))
    return flights.load_manifest(lake, landing).orderBy("dataset", "file_name")


def merge_flights(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge landed months and registries into Bronze, and count its flight rows. Follow with build-flights."""
    landing = Landing.from_folder(spark, args.landing, dict(args.rename))
    merged = flight_updates.merge_landing(Lake(spark, args.lake), landing)
    return count_rows_per_file(merged).orderBy("_arquivo_origem")


def update_flights(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge landed months and registries into Bronze, rebuild Silver and Gold, and reconcile the row counts."""
    lake = Lake(spark, args.lake)
    landing = Landing.from_folder(spark, args.landing, dict(args.rename))
    flight_updates.update_lake(lake, landing, Run.start(args.run_id))
    return flights.reconcile_layers(lake, flights.BronzeTables.from_lake(lake))


def build_flights(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild Silver with the data contract's results, Gold or both from the stored layer below, and count the rows."""
    lake = Lake(spark, args.lake)
    run = Run.start(args.run_id)
    if args.only:
        rebuild, written = FLIGHT_LAYERS[args.only]
        rebuild(lake, run)
        return union_labelled(
            {table.name: lake.read(table).groupBy().count() for table in written},
            "table_name",
        )
    bronze = flights.BronzeTables.from_lake(lake)
    flights.rebuild(lake, bronze, run)
    return flights.reconcile_layers(lake, bronze)


def quality(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how the latest flight load fared under each data rule, the most failures first."""
    return get_latest_results(
        Lake(spark, args.lake).read_log("quality_events")
    ).orderBy(F.desc("reprovadas"), "regra")


def lineage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show which table fed which in the flight loads of the log's last week."""
    return get_recent_edges(
        Lake(spark, args.lake).read_log("lineage_events"), DOMAIN
    ).orderBy("destino", "origem")


def datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the lake's datasets with their rows and columns."""
    return describe_datasets(Lake(spark, args.lake))


def columns(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the columns of the lake's datasets with their types and descriptions."""
    return list_table_columns(spark, _register_tables(spark, args))


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the lake's tables with their tags and their undescribed columns."""
    return audit_tables(spark, _register_tables(spark, args)).orderBy(
        "layer", "table_name", "tag_name"
    )


def history(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a published table's versions, or read one of them."""
    table = VersionedTable(spark, Lake(spark, args.lake).path(*args.table.split(".")))
    return table.history() if args.version is None else table.read(args.version)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer one read-only query over the lake."""
    lake = Lake(spark, args.lake)
    register_datasets(lake)
    register_temp_views(lake)
    answer = run_query(spark, args.statement, args.parameters, args.max_rows)
    print(", ".join(f"{name} {kind}" for name, kind in answer.columns), file=sys.stderr)
    return answer.rows


def candles(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up one ticker's candles."""
    window = CandleWindow(
        args.timeframe, args.year, args.start, args.end, args.before, args.limit
    )
    return look_up_candles(Lake(spark, args.lake), args.ticker, window).orderBy(
        "row_no"
    )


def indicators(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give the stored daily candles their returns, moving averages, volatility and drawdown."""
    daily = (
        gold_dataset(Lake(spark, args.lake)).read().filter(F.col("timeframe") == DAILY)
    )
    return price_indicators(filter_by_prefixes(daily, parse_prefixes(args.prefixes)))


def tickers(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the tickers that can be looked up."""
    published = published_tickers(gold_dataset(Lake(spark, args.lake)).read())
    return search_tickers(published, [args.search]).select("ticker").orderBy("ticker")


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a punctuality report on the stored wide table."""
    rows = REPORTS[args.name](Lake(spark, args.lake).read(WIDE))
    return rows.orderBy("posicao" if "posicao" in rows.columns else rows.columns)


def ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer questions in plain Portuguese or English from the stored wide table."""
    answers = answer_questions(Lake(spark, args.lake).read(WIDE), args.questions)
    return (select_first_tables(answers) if args.first else answers).orderBy(
        "question_no", "table_no", "posicao"
    )


def profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer the columns of a comma-separated file, with statistics of the numeric ones."""
    csv = read_csv_inferred(spark, args.path)
    if csv.profile.filter(F.col("kind").isin("integer", "float")).isEmpty():
        return csv.profile
    return csv.profile.join(describe_numeric(csv.rows), "column_name", "left").orderBy(
        "column_no"
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query or job on a folder of input tables."""
    function = QUERIES[args.name]
    if not args.lake:
        return function(spark, args.data)
    if "lake" not in inspect.signature(function).parameters:
        raise InvalidRequestError(f"{args.name} writes nothing, so it takes no lake.")
    return function(spark, args.data, lake=Lake(spark, args.lake))


def _output_result(result: DataFrame, output: str | None) -> None:
    """Executors write a result of any size to `output`; only a small one may pass through this process."""
    if output:
        export_json(result, output)
        return
    lines = to_json_lines(result).take(MAX_ROW_CAP + 1)
    if len(lines) > MAX_ROW_CAP:
        raise InvalidRequestError(
            f"The result has over {MAX_ROW_CAP} rows, too many to print. Give --output."
        )
    for row in lines:
        print(row.json_line)


def _require_all_loaded(verdicts: DataFrame) -> DataFrame:
    failed = verdicts.filter(F.col("verdict") != LOADED).collect()
    if failed:
        raise DataQualityError(
            "; ".join(f"{year.year} {year.verdict} ({year.reason})" for year in failed)
        )
    return verdicts


def _require_no_failures(reasons: dict[int, str], verdict: str) -> None:
    if reasons:
        raise DataQualityError(
            "; ".join(
                f"{year} {verdict} ({reason})"
                for year, reason in sorted(reasons.items())
            )
        )


def _register_tables(spark: SparkSession, args: Arguments) -> list[tuple[str, str]]:
    return [
        (dataset.layer, dataset.table_name)
        for dataset in register_datasets(Lake(spark, args.lake))
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="varve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Arguments], DataFrame], on_lake: bool = True
    ) -> Callable:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "--output", help="new folder for the result, instead of printing it"
        )
        if on_lake:
            subparser.add_argument(
                "--lake", required=True, help="root folder of the lake"
            )
        return subparser.add_argument

    raw = {"required": True, "help": "folder that holds ano=YYYY/COTAHIST_AYYYY.TXT"}
    years = {"required": True, "nargs": 2, "type": int, "metavar": ("FIRST", "LAST")}
    loaded_at = {
        "type": datetime.fromisoformat,
        "help": "UTC load time; give the same one again to retry a load",
    }

    option = command(load_quotes)
    option("--raw", **raw)
    option("--years", **years)
    option(
        "--prefixes",
        help="comma-separated ticker prefixes for Gold; all tickers by default",
    )
    option("--no-gold", action="store_true", help="stop after Silver")
    option("--no-gates", action="store_true", help="skip the raw and Bronze gates")
    option("--loaded-at", **loaded_at)
    option("--run-id")

    option = command(update_quotes)
    option("--raw", **raw)
    option("--loaded-at", **loaded_at)
    option("--run-id")

    option = command(audit_quotes, on_lake=False)
    option("--raw", help=raw["help"])
    option("--lake", help="root folder of the lake whose Bronze is checked")
    option("--years", **years)
    option(
        "--findings",
        help="new folder for every raw fault with its file and line, and every failed Bronze check",
    )

    option = command(check_raw, on_lake=False)
    option("--raw", **raw)
    option("--years", **years)
    command(check_bronze)("--years", **years)

    option = command(build_quotes)
    option("--years", **years)
    option("--run-id")

    option = command(build_candles)
    option("--prefixes", help="comma-separated ticker prefixes; all tickers by default")
    option("--run-id")

    for job in (load_flights, merge_flights, update_flights):
        option = command(job)
        option(
            "--landing",
            required=True,
            help="folder that holds vra/*.csv and referencias/*.csv",
        )
        option(
            "--rename",
            nargs=2,
            action="append",
            default=[],
            metavar=("LANDED", "STANDARD"),
            help="registry file",
        )
        if job is not merge_flights:
            option("--run-id")

    option = command(build_flights)
    option("--only", choices=FLIGHT_LAYERS, help="rebuild this layer alone")
    option("--run-id")
    for listing in (quality, lineage, datasets, columns, audit):
        command(listing)

    option = command(history)
    option("table", help="such as bronze.vra")
    option("--version", type=int)

    option = command(sql)
    option("statement")
    option(
        "--parameters",
        type=json.loads,
        help='values for :name markers as JSON, such as {"name": 1}',
    )
    option("--max-rows", type=int, default=DEFAULT_ROW_CAP)

    option = command(candles)
    option("ticker")
    option("--timeframe", default="1d", help="1d for days, 1m for months")
    option("--year", type=int)
    for name in ("--start", "--end", "--before"):
        option(name, type=date.fromisoformat)
    option("--limit", type=int, default=MAX_CANDLES)

    command(tickers)("--search", default="", help="text that the tickers must contain")
    command(report)("name", choices=REPORTS)
    command(indicators)(
        "--prefixes", help="comma-separated ticker prefixes; all tickers by default"
    )
    command(profile, on_lake=False)("path")

    option = command(ask)
    option("questions", nargs="+")
    option(
        "--first",
        action="store_true",
        help="answer only the first thing that a question asks; name the rest",
    )

    option = command(query, on_lake=False)
    option("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    option("--data", required=True, help="folder that holds the input tables")
    option("--lake", help="where a job writes; a new scratch lake by default")
    return parser
