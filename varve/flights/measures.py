"""Metric definitions and minimum volume thresholds shared by all flight reports.

A leg with a null delay, such as a cancelled one, counts as a flight but is neither late nor on time. Late and
on-time rates use rated legs as the denominator, while the cancellation rate uses all legs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from varve.errors import InvalidRequestError
from varve.flights.gold import DOMESTIC, INTERNATIONAL
from varve.functions.numbers import (
    WIDE_INTEGER_TYPE,
    percentage,
    rounded_mean,
    rounded_ratio,
)
from varve.scratch import checkpoint


@dataclass(frozen=True)
class VolumeThreshold:
    """Minimum flight count for a group to be ranked, so that small samples cannot top a ranking.

    The threshold is `flights`, capped at 1/`one_in` of all legs so that short periods remain reportable.
    """

    flights: int
    one_in: int = 1

    def minimum(self, total_legs: int) -> int:
        return min(self.flights, -(-total_legs // self.one_in))


CARRIER_THRESHOLD = VolumeThreshold(10_000, one_in=100)
AIRPORT_THRESHOLD = VolumeThreshold(5_000, one_in=200)
ROUTE_THRESHOLD = VolumeThreshold(2_000, one_in=500)
SCOPE_THRESHOLD = VolumeThreshold(2_000, one_in=500)
NO_THRESHOLD = VolumeThreshold(0)


def _scope_delay(scope: str) -> Column:
    return F.when(F.col("escopo_voo") == scope, F.col("atraso_partida_min"))


def _scope_gap() -> Column:
    """Return international minus domestic mean delay, using a common denominator to round only once."""
    intl_delay = _scope_delay(INTERNATIONAL)
    domestic_delay = _scope_delay(DOMESTIC)
    intl_count = F.count(intl_delay).cast(WIDE_INTEGER_TYPE)
    domestic_count = F.count(domestic_delay).cast(WIDE_INTEGER_TYPE)
    return rounded_ratio(
        F.sum(intl_delay) * domestic_count - F.sum(domestic_delay) * intl_count,
        intl_count * domestic_count,
    )


MEASURES: dict[str, Callable[[], Column]] = {
    "voos": lambda: F.count("*"),
    "pct_cancelados": lambda: percentage(F.count_if("voo_cancelado"), F.count("*")),
    "atraso_medio_min": lambda: rounded_mean("atraso_partida_min"),
    "pct_atrasados": lambda: percentage(
        F.count_if(~F.col("partida_pontual")), F.count("partida_pontual")
    ),
    "pct_pontuais": lambda: percentage(
        F.count_if("partida_pontual"), F.count("partida_pontual")
    ),
    "cancelados": lambda: F.count_if("voo_cancelado"),
    "atrasados": lambda: F.count_if(~F.col("partida_pontual")),
    "pontuais": lambda: F.count_if("partida_pontual"),
    "chegadas_tardias": lambda: F.count_if(~F.col("chegada_pontual")),
    "chegadas_pontuais": lambda: F.count_if("chegada_pontual"),
    "pct_chegada_tardia": lambda: percentage(
        F.count_if(~F.col("chegada_pontual")), F.count("chegada_pontual")
    ),
    "pct_chegada_pontual": lambda: percentage(
        F.count_if("chegada_pontual"), F.count("chegada_pontual")
    ),
    "atraso_saida_min": lambda: rounded_mean("atraso_partida_min"),
    "atraso_chegada_min": lambda: rounded_mean("atraso_chegada_min"),
    "recuperados_medio_min": lambda: rounded_mean("minutos_recuperados"),
    "voos_domesticos": lambda: F.count_if(F.col("escopo_voo") == DOMESTIC),
    "voos_internacionais": lambda: F.count_if(F.col("escopo_voo") == INTERNATIONAL),
    "atraso_domestico": lambda: rounded_mean(_scope_delay(DOMESTIC)),
    "atraso_internacional": lambda: rounded_mean(_scope_delay(INTERNATIONAL)),
    "diferenca_min": _scope_gap,
}

STANDARD = (
    "voos",
    "pct_cancelados",
    "atraso_medio_min",
    "pct_atrasados",
    "pct_pontuais",
)
DELAY_MEASURES = ("voos", "atraso_medio_min", "pct_atrasados")
RECOVERY_MEASURES = (
    "voos",
    "atraso_saida_min",
    "atraso_chegada_min",
    "recuperados_medio_min",
)
SCOPE_GAP_MEASURES = (
    "voos_domesticos",
    "voos_internacionais",
    "atraso_domestico",
    "atraso_internacional",
    "diferenca_min",
)


def compute_delay_metrics(
    legs: DataFrame,
    group_cols: Sequence[str | Column],
    measures: Sequence[str] = STANDARD,
    where: Column | None = None,
    min_flights: int = 0,
) -> DataFrame:
    """Aggregate `measures` over the legs matching `where`, keeping groups with at least `min_flights` legs."""
    filtered_legs = legs if where is None else legs.filter(where)
    return (
        _aggregate(filtered_legs, group_cols, measures)
        .filter(F.col("_legs") >= min_flights)
        .drop("_legs")
    )


def compute_metrics_with_total(
    legs: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    where: Column | None = None,
) -> tuple[DataFrame, int]:
    """Return the `compute_delay_metrics` result and the unfiltered leg count in a single pass.

    Volume thresholds depend on that count, so legs that do not match `where` are counted in separate groups,
    which are then dropped.
    """
    flagged_legs = legs.withColumn("_wanted", F.lit(True) if where is None else where)
    observation = Observation()
    metrics = checkpoint(
        _aggregate(flagged_legs, ["_wanted", *group_cols], measures).observe(
            observation, F.sum("_legs").alias("legs")
        )
    )
    return (
        metrics.filter("_wanted").drop("_wanted", "_legs"),
        observation.get["legs"] or 0,
    )


def _aggregate(
    legs: DataFrame, group_cols: Sequence[str | Column], measures: Sequence[str]
) -> DataFrame:
    unknown = [name for name in measures if name not in MEASURES]
    if unknown:
        raise InvalidRequestError(f"Unknown measures: {', '.join(unknown)}")
    return legs.groupBy(*group_cols).agg(
        F.count("*").alias("_legs"),
        *(MEASURES[name]().alias(name) for name in measures),
    )
