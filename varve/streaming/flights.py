"""Streaming jobs for incoming Bronze flight rows. They apply the same transformations as the batch jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.flights.contract import build_quarantine, count_rule_results
from varve.flights.gold import LEG_KEY, build_fact, deduplicate_legs, with_ratings
from varve.flights.registries import Registries
from varve.flights.silver import TIME_COLUMNS, parse_times, parse_flights
from varve.functions.text import all_of, is_non_empty
from varve.lake.lake import Lake
from varve.operators.sizing import fits_broadcast
from varve.streaming.job import StreamJob
from varve.streaming.tables import StreamTable

# Maximum number of incoming legs to broadcast when deduplicating against existing rows.
MAX_BROADCAST_LEGS = 100_000


class FactStream(StreamJob):
    """Appends each leg to `fact` exactly once, even if duplicates arrive late or are formatted differently."""

    name = "flights_fact"

    def __init__(self, lake: Lake, bronze: DataFrame, registries: Registries):
        super().__init__(lake, bronze.select(*LEG_KEY))
        self._registries = registries
        self.fact = self._table(
            "fato_voos", self._as_fact(parse_times(self.stream)).schema, _get_leg_date()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = parse_times(batch_df)
        day_counts = self.fact.count_by_part(incoming_df)
        self.fact.append(
            batch_id,
            self._as_fact(_find_new_leg_keys(incoming_df, self.fact, day_counts)),
            day_counts,
        )

    def _as_fact(self, legs: DataFrame) -> DataFrame:
        return build_fact(with_ratings(legs), self._registries)


class AirportDaysStream(StreamJob):
    """Maintains daily departure, cancellation and delay metrics per airport. Each batch recomputes affected days."""

    name = "airport_days"

    def __init__(self, lake: Lake, bronze: DataFrame):
        super().__init__(
            lake, bronze.filter(is_non_empty("icao_origem")).select(*LEG_KEY)
        )
        legs = parse_times(self.stream)
        self._legs = self._table("legs", legs.schema, _get_leg_date())
        self._days = self._table(
            "days",
            _aggregate_airport_days(legs).schema,
            F.trunc("partida_prevista_data", "month"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scheduled_df = parse_times(batch_df).filter(
            F.col("partida_prevista").isNotNull()
        )
        day_counts = self._legs.count_by_part(scheduled_df)
        self._legs.append(
            batch_id,
            _find_new_leg_keys(scheduled_df, self._legs, day_counts),
            day_counts,
        )
        # The aggregate has one row per airport and day, so monthly partitions stay small.
        months = {f"{day[:7]}-01" for day in day_counts}
        unchanged_df = self._days.read(months).filter(
            ~F.col("partida_prevista_data").cast("string").isin(*day_counts)
        )
        self._days.replace(
            batch_id,
            unchanged_df.union(_aggregate_airport_days(self._legs.read(day_counts))),
            months,
        )

    def days(self) -> DataFrame:
        """Return the current metrics for every airport and day."""
        return self._days.read()


class ContractStream(StreamJob):
    """Maintains pass/fail `counts` per file and rule, and appends failing rows to `quarantine`."""

    name = "contract_counts"

    def __init__(self, lake: Lake, bronze: DataFrame, registries: Registries):
        super().__init__(lake, bronze)
        self._registries = registries
        silver = parse_flights(bronze)
        self.quarantine = self._log(
            "vra_quarentena", build_quarantine(silver, registries).schema
        )
        self.counts = self._table("counts", self._count(silver).schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        silver = parse_flights(batch_df)
        self.quarantine.append(batch_id, build_quarantine(silver, self._registries))
        grouped = (
            self.counts.read()
            .unionByName(self._count(silver))
            .groupBy("_arquivo_origem", "regra")
        )
        self.counts.replace(
            batch_id,
            grouped.agg(
                *(F.sum(name).alias(name) for name in ("aprovadas", "reprovadas"))
            ),
        )

    def _count(self, silver: DataFrame) -> DataFrame:
        return count_rule_results(
            silver, self._registries, by=["_arquivo_origem"]
        ).drop("posicao")


def _get_leg_date() -> Column:
    """Return the date of a leg's first non-null timestamp, so unscheduled legs also spread across partitions."""
    return F.coalesce(*TIME_COLUMNS).cast("date")


def _aggregate_airport_days(legs: DataFrame) -> DataFrame:
    delay = F.col("atraso_partida_min")
    grouped = with_ratings(legs).groupBy("icao_origem", "partida_prevista_data")
    return grouped.agg(
        F.count("*").alias("voos"),
        F.count_if("voo_cancelado").alias("cancelados"),
        F.count(delay).alias("avaliados"),
        F.count_if(~F.col("partida_pontual")).alias("atrasados"),
        F.avg(delay).alias("atraso_medio_min"),
        F.max(delay).alias("atraso_maximo_min"),
    )


def _find_new_leg_keys(
    batch_df: DataFrame, target: StreamTable, day_counts: dict[str, int]
) -> DataFrame:
    """Return the batch's distinct leg keys that are not yet in `target`.

    Duplicates share the same date, so only the partitions in `day_counts` are read.
    """
    incoming_df = deduplicate_legs(batch_df).alias("arrived")
    existing_df = target.read(day_counts).alias("seen")
    join_condition = all_of(
        F.col(f"arrived.{name}").eqNullSafe(F.col(f"seen.{name}")) for name in LEG_KEY
    )
    if sum(day_counts.values()) <= MAX_BROADCAST_LEGS and fits_broadcast(batch_df):
        # A few late rows can span many partitions. Prefilter with a broadcast semi join to avoid shuffling them.
        existing_df = existing_df.join(
            F.broadcast(incoming_df), join_condition, "left_semi"
        )
    return incoming_df.join(existing_df, join_condition, "left_anti")
