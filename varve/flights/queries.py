"""Flight queries that run directly against the input tables in `data_dir`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from varve.flights import (
    audits,
    contract,
    inputs,
    models,
    network,
    propagation,
    reports,
)
from varve.flights.bronze import FLIGHT_LAYOUT, bronze_rows
from varve.flights.questions import answer_questions, select_first_tables
from varve.flights.registries import FOREIGN, NATIONAL, Registries, deduplicate_carriers
from varve.flights.silver import DELAY_COLUMNS, parse_flights
from varve.operators.frames import union_labelled
from varve.operators.profile import describe_numeric, key_coverage, null_counts
from varve.operators.ranking import preview
from varve.scratch import scratch_path
from varve.sources.csv_lines import CsvFiles
from varve.sources.tables import read_table

STANDARD_QUESTIONS = (
    "Which airports have the most late departures?",
    "Which domestic routes have the highest mean delay?",
    "How does the average delay develop over the day?",
    "Which airline has the best punctuality and the fewest cancellations?",
    "Are international flights delayed more than domestic ones, and at which airports?",
    "Quais companhias mais recuperam tempo no ar, e quais rotas recuperam menos?",
)
FILTERED_QUESTIONS = (
    "Quais companhias mais atrasaram em janeiro de 2026?",
    "Which foreign airports have the most delays?",
    "How many flights of QJX were cancelled from March to May 2026?",
    "What is the mean arrival delay from SBQ0 to foreign airports?",
    "Quanto do atraso noturno em SBQ0 é herdado da manhã?",
    "Which airlines are late when it rains?",
)


# Ingestion checks and data profiling


def flight_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed flight file has the twelve required columns, and list any that are missing."""
    return CsvFiles(
        read_table(spark, data_dir, "flight_csv_lines"), FLIGHT_LAYOUT
    ).check()


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze row count and latest load time for each source file."""
    return audits.count_rows_per_file(inputs.read_bronze(spark, data_dir))


def time_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing-value sentinels and fractional seconds in each time column."""
    return audits.profile_time_columns(inputs.read_bronze(spark, data_dir))


def flights_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated and missing values in each column, before and after type parsing."""
    bronze = inputs.read_bronze(spark, data_dir)
    return union_labelled(
        {"bronze": null_counts(bronze), "silver": null_counts(parse_flights(bronze))},
        "layer",
    )


def flights_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows under three definitions of a duplicate."""
    return audits.repeats(inputs.read_bronze(spark, data_dir))


def flights_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the delay columns, before plausibility rules are applied."""
    return describe_numeric(inputs.load_silver(spark, data_dir), DELAY_COLUMNS)


def flights_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` Silver rows, ordered by scheduled departure."""
    flight_cols = ("icao_empresa", "numero_voo", "icao_origem", "icao_destino")
    schedule_cols = (
        "partida_prevista",
        "partida_prevista_data",
        "partida_prevista_hora",
    )
    flights = inputs.load_silver(spark, data_dir).select(
        *flight_cols, *schedule_cols, *DELAY_COLUMNS, "situacao_voo"
    )
    return preview(
        flights,
        count,
        ["partida_prevista", *flight_cols, *DELAY_COLUMNS, "situacao_voo"],
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of flights, routes and records, per file and overall."""
    return audits.estimate_distinct_counts(inputs.read_bronze(spark, data_dir))


def unregistered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier, airport and operation codes that appear in flights but are missing from the registries."""
    return audits.find_unregistered_codes(
        inputs.read_bronze(spark, data_dir), Registries.from_tables(spark, data_dir)
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flight rows, files and days affected by each combination of rule violations."""
    registries = Registries.from_tables(spark, data_dir)
    return contract.count_quarantine_reasons(
        contract.build_quarantine(inputs.load_silver(spark, data_dir), registries)
    )


def flights_restated_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled departures that have conflicting records and are therefore counted more than once."""
    return audits.find_restated_legs(inputs.legs(spark, data_dir))


def flights_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that merging the landed files would add and remove per month, without writing anything."""
    landed_files = CsvFiles(
        read_table(spark, data_dir, "flight_csv_lines"), FLIGHT_LAYOUT
    )
    return audits.count_changes_by_month(
        inputs.read_bronze(spark, data_dir), bronze_rows(landed_files)
    )


def registry_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a usable ICAO code in each registry."""
    tables = {
        NATIONAL: "carriers_national",
        FOREIGN: "carriers_foreign",
        "aerodromos": "airports",
    }
    coverage = {
        label: key_coverage(read_table(spark, data_dir, name), "icao")
        for label, name in tables.items()
    }
    return union_labelled(coverage, "registry").toDF(
        "registry", "linhas", "com_icao", "icao_distintos"
    )


def preferred_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred registry entry for each carrier code."""
    return deduplicate_carriers(Registries.from_tables(spark, data_dir).carriers)


# Punctuality reports


def worst_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten high-volume domestic airports with the highest late-departure rate."""
    return reports.worst_airports(inputs.load_wide(spark, data_dir))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten high-volume domestic routes with the highest mean departure delay."""
    return reports.worst_routes(inputs.load_wide(spark, data_dir))


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departure delay by hour of day."""
    return reports.delay_by_hour(inputs.legs(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare large carriers on punctuality, cancellations and mean delay."""
    return reports.carrier_scorecard(inputs.load_wide(spark, data_dir))


def delay_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays for domestic and international flights."""
    return reports.delay_by_scope(inputs.legs(spark, data_dir))


def scope_gap_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten domestic airports where international departure delay most exceeds domestic delay."""
    return reports.scope_gap_by_airport(inputs.load_wide(spark, data_dir))


def recovery_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize in-flight delay recovery for each large carrier."""
    return reports.recovery_by_carrier(inputs.load_wide(spark, data_dir))


def worst_recovery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten high-volume routes with the least in-flight delay recovery."""
    return reports.worst_recovery_routes(inputs.load_wide(spark, data_dir))


def recovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize whether legs that recover time in flight arrive on time."""
    return reports.recovery_outcomes(inputs.legs(spark, data_dir))


def unrated_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legs that cannot be rated for punctuality, by flight status."""
    return reports.unrated_by_status(inputs.legs(spark, data_dir))


def delay_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays and cancellations by weekday, authorization code, line type and destination."""
    return reports.delay_by_factor(inputs.load_wide(spark, data_dir))


def delay_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily and monthly delays and cancellations per scope."""
    return reports.delay_time_series(inputs.legs(spark, data_dir))


def carrier_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each carrier's punctuality and cancellations by line type."""
    return reports.carrier_line_metrics(inputs.load_wide(spark, data_dir))


def punctuality_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's punctuality at the 15- and 30-minute thresholds."""
    return reports.punctuality_thresholds(inputs.load_wide(spark, data_dir))


def flights_question_answering(
    spark: SparkSession, data_dir: str, questions: Sequence[str] = STANDARD_QUESTIONS
) -> DataFrame:
    """Answer natural-language business questions, including how each was interpreted."""
    return answer_questions(inputs.load_wide(spark, data_dir), questions)


def flights_narrowed_questions(
    spark: SparkSession, data_dir: str, questions: Sequence[str] = FILTERED_QUESTIONS
) -> DataFrame:
    """Return one ranking, value or rejection for each question filtered by period, carrier, airport or country."""
    answers = select_first_tables(
        answer_questions(inputs.load_wide(spark, data_dir), questions)
    )
    return answers.dropna(subset="posicao").select(
        "question_no", "posicao", "understood", "label", "value"
    )


# Delay causes and route network analysis


def evening_delay_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each airport's evening delay on the same day's morning delay."""
    return propagation.regress_evening_delay(inputs.legs(spark, data_dir))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a flight's next leg departs late after a late arrival, per carrier."""
    return propagation.knock_on_delays(inputs.legs(spark, data_dir))


def delay_root_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports where chains of propagated delays start."""
    return propagation.summarize_root_delays(inputs.legs(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of departure delay for each airport."""
    return models.compute_delay_quantiles(inputs.legs(spark, data_dir))


def delay_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the effects of hour, weekday, line type, airport and carrier on departure delay."""
    return models.estimate_factor_effects(inputs.legs(spark, data_dir))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by their late-departure rate in each daypart."""
    return models.cluster_airports(inputs.legs(spark, data_dir))


def late_departure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 5, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a model on legs before `cutoff`, then predict late-departure probability from `cutoff` onward."""
    model_path = model_path or scratch_path(spark, "lateness-model")
    return models.backtest_lateness(inputs.legs(spark, data_dir), cutoff, model_path)


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with enough volume to be ranked, with their row counts."""
    return network.find_frequent_routes(
        inputs.read_bronze(spark, data_dir)
    ).withColumnRenamed("rows", "estimated_rows")


def route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hops over flown routes from the busiest airport to every other airport."""
    return network.compute_hops_from_hub(inputs.read_bronze(spark, data_dir))
