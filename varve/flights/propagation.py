"""Delay propagation from morning to evening at an airport, and between consecutive legs of a flight."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.flights.gold import ON_TIME_THRESHOLD_MINUTES
from varve.functions.text import is_non_empty
from varve.operators.graph import find_roots
from varve.scratch import checkpoint

MORNING_HOURS, EVENING_HOURS = (5, 11), (18, 23)

# Maximum scheduled ground time for two legs to count as connected. Must be less than one day.
MAX_TURNAROUND = timedelta(minutes=180)

FLIGHT_KEY = ("icao_empresa", "numero_voo")


def regress_evening_delay(legs: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress daily mean evening delay on mean morning delay for each origin, weighting days equally."""
    return regress_evening_delay_by(
        legs.filter(is_non_empty("icao_origem")), ["icao_origem"], min_days
    )


def regress_evening_delay_by(
    legs: DataFrame, group_cols: Sequence[str], min_days: int = 10
) -> DataFrame:
    """Run the same regression as `regress_evening_delay`, grouped by `group_cols`."""

    def mean_delay(hours: tuple[int, int]) -> Column:
        return F.avg(
            F.when(
                F.col("hora_partida_prevista").between(*hours),
                F.col("atraso_partida_min"),
            )
        )

    def has_variance(col_name: str) -> Column:
        # Compare min and max because the floating-point variance of equal values may not be exactly 0.
        return F.min(col_name) < F.max(col_name)

    daily_means = (
        legs.groupBy(*group_cols, "partida_prevista_data")
        .agg(
            mean_delay(MORNING_HOURS).alias("morning"),
            mean_delay(EVENING_HOURS).alias("evening"),
        )
        .dropna(subset=["morning", "evening"])
    )
    covariance = F.covar_pop("morning", "evening")
    stddev_product = F.stddev_pop("morning") * F.stddev_pop("evening")
    regression_stats = daily_means.groupBy(*group_cols).agg(
        F.count("*").alias("day_count"),
        F.avg("morning").alias("morning_mean"),
        F.avg("evening").alias("evening_mean"),
        F.when(has_variance("morning"), covariance / F.var_pop("morning")).alias(
            "slope"
        ),
        F.when(
            has_variance("morning") & has_variance("evening"),
            covariance / stddev_product,
        ).alias("correlation"),
    )
    return regression_stats.filter(F.col("day_count") >= min_days)


def match_inbound_legs(legs: DataFrame) -> DataFrame:
    """Return `legs`, `late_legs`, `late_minutes` and the `inbound` leg per flight, origin and scheduled departure.

    The inbound leg is the same flight's latest scheduled arrival at that airport within `MAX_TURNAROUND`, or null.
    This as-of join uses a window to avoid generating candidate pairs: arrival and departure events are partitioned
    by flight, airport and day, and a running maximum gives each departure its latest arrival. Simultaneous events
    are aggregated before the shuffle, so a window partition has at most one row per scheduled time, however many
    legs share it.
    """
    # Sorting is fastest with a high-cardinality column first.
    partition_cols = ["day", "airport", *FLIGHT_KEY]
    late_delay = F.when(_is_late("delay"), F.col("delay"))
    aggregated_events = (
        _build_leg_events(legs)
        .groupBy("time", *partition_cols)
        .agg(
            F.max("arrival").alias("arrival"),
            F.count("delay").alias("legs"),
            F.count(late_delay).alias("late_legs"),
            F.sum(late_delay).alias("late_minutes"),
        )
    )
    latest_arrival = F.max("arrival").over(
        Window.partitionBy(*partition_cols).orderBy("time")
    )
    inbound = F.when(
        F.col("latest.chegada_prevista") + MAX_TURNAROUND >= F.col("time"),
        F.col("latest"),
    )
    return (
        aggregated_events.withColumn("latest", latest_arrival)
        .filter(F.col("legs") > 0)
        .select(
            *FLIGHT_KEY,
            "airport",
            "time",
            "legs",
            "late_legs",
            "late_minutes",
            inbound.alias("inbound")
        )
        .withColumnsRenamed({"airport": "icao_origem", "time": "partida_prevista"})
    )


def knock_on_delays(legs: DataFrame) -> DataFrame:
    """Count each carrier's connections and its late departures after late and on-time inbound legs."""
    inbound_late = _is_late("inbound.atraso_chegada_min")
    connections = match_inbound_legs(legs).filter(F.col("inbound").isNotNull())
    return connections.groupBy("icao_empresa").agg(
        F.sum("legs").alias("connections"),
        _sum_if(inbound_late, "legs").alias("late_inbound"),
        _sum_if(inbound_late, "late_legs").alias("late_after_late"),
        _sum_if(~inbound_late, "late_legs").alias("late_after_punctual"),
    )


def summarize_root_delays(legs: DataFrame) -> DataFrame:
    """Count the late legs that started a delay chain at each airport, and total their downstream legs and minutes.

    A late leg inherits its delay if its inbound leg both departed and arrived late. Any other late leg starts a chain.
    """
    inherits_delay = _is_late("inbound.atraso_partida_min") & _is_late(
        "inbound.atraso_chegada_min"
    )
    node = F.struct(*FLIGHT_KEY, "icao_origem", "partida_prevista")
    parent = F.when(
        inherits_delay,
        F.struct(*FLIGHT_KEY, "inbound.icao_origem", "inbound.partida_prevista"),
    )
    late_departures = match_inbound_legs(legs).filter(F.col("late_legs") > 0)
    nodes = checkpoint(
        late_departures.select(
            node.alias("node"), parent.alias("parent"), "late_legs", "late_minutes"
        )
    )

    has_parent = F.col("parent").isNotNull()
    roots = find_roots(nodes.filter(has_parent).select("node", "parent"))
    return (
        nodes.join(roots, "node", "left")
        .groupBy(
            F.coalesce("root.icao_origem", "node.icao_origem").alias("icao_origem")
        )
        .agg(
            _sum_if(~has_parent, "late_legs").alias("root_legs"),
            _sum_if(has_parent, "late_legs").alias("inherited_legs"),
            _sum_if(has_parent, "late_minutes").alias("inherited_minutes"),
            F.coalesce(F.max("steps"), F.lit(0)).alias("longest_chain"),
        )
    )


def _build_leg_events(legs: DataFrame) -> DataFrame:
    """Explode each complete leg into a departure event with its `delay` and an `arrival` per possible connection day."""
    complete_legs = legs.filter(
        is_non_empty(*FLIGHT_KEY, "icao_origem", "icao_destino")
        & F.col("minutos_recuperados").isNotNull()
    )
    departure_time = F.col("partida_prevista")
    arrival_time = F.col("chegada_prevista")
    # In local time, a leg's scheduled arrival can precede its departure. It must still only connect to later departures.
    ready_time = F.greatest(arrival_time, departure_time + timedelta(microseconds=1))
    first_day = ready_time.cast("date")
    last_day = (arrival_time + MAX_TURNAROUND).cast("date")

    def build_event(
        airport_col: str, day: Column, time: Column, is_arrival: bool
    ) -> Column:
        fields = {
            "airport": F.col(airport_col),
            "day": day,
            "time": time,
            "is_arrival": F.lit(is_arrival),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    events = F.array(
        build_event("icao_origem", departure_time.cast("date"), departure_time, False),
        build_event("icao_destino", first_day, ready_time, True),
        F.when(
            last_day > first_day,
            build_event("icao_destino", last_day, ready_time, True),
        ),
    )
    # Structs compare field by field, so this order sets the precedence among candidate inbound legs.
    leg = F.struct(
        "chegada_prevista",
        "atraso_chegada_min",
        "atraso_partida_min",
        "partida_prevista",
        "icao_origem",
    )
    is_arrival = F.col("is_arrival")
    return (
        complete_legs.select("*", F.inline(events))
        .filter(is_arrival.isNotNull())
        .withColumns(
            {
                "arrival": F.when(is_arrival, leg),
                "delay": F.when(~is_arrival, F.col("atraso_partida_min")),
            }
        )
    )


def _is_late(delay_col: str) -> Column:
    return F.col(delay_col) > ON_TIME_THRESHOLD_MINUTES


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
