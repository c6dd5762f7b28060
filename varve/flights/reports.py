"""Punctuality, cancellation and delay recovery reports built on the wide table.

Reports that take `legs_df` need no resolved names, so any legs with punctuality flags are enough. Rankings include
a `posicao` column and break ties on the grouping columns, so results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.flights.gold import DOMESTIC, HOME, ON_TIME_THRESHOLD_MINUTES, SCOPES
from varve.flights.measures import (
    AIRPORT_THRESHOLD,
    CARRIER_THRESHOLD,
    DELAY_MEASURES,
    RECOVERY_MEASURES,
    ROUTE_THRESHOLD,
    SCOPE_THRESHOLD,
    SCOPE_GAP_MEASURES,
    VolumeThreshold,
    compute_delay_metrics,
    compute_metrics_with_total,
)
from varve.functions.numbers import percentage
from varve.operators.ranking import rank_all, top

ORIGIN_COLUMNS = ("nome_aeroporto_origem", "municipio_origem", "uf_origem")
DESTINATION_COLUMNS = ("nome_aeroporto_destino", "municipio_destino", "uf_destino")
ROUTE_COLUMNS = ("rota_municipios", "rota_icao")
FACTOR_COLUMNS = (
    "dia_semana",
    "descricao_di",
    "descricao_tipo_linha",
    "nome_aeroporto_destino",
    "pais_destino",
)


def worst_airports(
    wide_df: DataFrame, threshold: VolumeThreshold = AIRPORT_THRESHOLD, k: int = 10
) -> DataFrame:
    """Return the `k` high-volume domestic airports with the highest percentage of delayed departures."""
    airports_df, total_legs = compute_metrics_with_total(
        wide_df, ORIGIN_COLUMNS, DELAY_MEASURES, F.col("pais_origem") == HOME
    )
    eligible_df = airports_df.filter(F.col("voos") >= threshold.minimum(total_legs))
    return top(eligible_df, [F.desc("pct_atrasados"), *ORIGIN_COLUMNS], k, "posicao")


def worst_routes(
    wide_df: DataFrame, threshold: VolumeThreshold = ROUTE_THRESHOLD, k: int = 10
) -> DataFrame:
    """Return the `k` high-volume domestic routes with the highest mean departure delay."""
    routes_df, total_legs = compute_metrics_with_total(
        wide_df, ROUTE_COLUMNS, DELAY_MEASURES, F.col("escopo_voo") == DOMESTIC
    )
    eligible_df = routes_df.filter(F.col("voos") >= threshold.minimum(total_legs))
    return top(eligible_df, [F.desc("atraso_medio_min"), *ROUTE_COLUMNS], k, "posicao")


def worst_recovery_routes(
    wide_df: DataFrame, threshold: VolumeThreshold = ROUTE_THRESHOLD, k: int = 10
) -> DataFrame:
    """Return the `k` high-volume routes with the lowest mean in-flight delay recovery."""
    routes_df, total_legs = compute_metrics_with_total(
        wide_df,
        ROUTE_COLUMNS,
        RECOVERY_MEASURES,
        F.col("minutos_recuperados").isNotNull(),
    )
    eligible_df = routes_df.filter(F.col("voos") >= threshold.minimum(total_legs))
    return top(eligible_df, ["recuperados_medio_min", *ROUTE_COLUMNS], k, "posicao")


def scope_gap_by_airport(
    wide_df: DataFrame, threshold: VolumeThreshold = SCOPE_THRESHOLD, k: int = 10
) -> DataFrame:
    """Return the top `k` domestic airports by international minus domestic delay. Both scopes must meet `threshold`."""
    group_cols = ("nome_aeroporto_origem", "municipio_origem")
    airports_df, total_legs = compute_metrics_with_total(
        wide_df, group_cols, SCOPE_GAP_MEASURES, F.col("pais_origem") == HOME
    )
    eligible_df = airports_df.filter(
        F.least("voos_domesticos", "voos_internacionais")
        >= threshold.minimum(total_legs)
    )
    return top(eligible_df, [F.desc("diferenca_min"), *group_cols], k, "posicao")


def carrier_scorecard(
    wide_df: DataFrame, threshold: VolumeThreshold = CARRIER_THRESHOLD
) -> DataFrame:
    """Return cancellation rate, on-time rate and mean delay per high-volume carrier, most punctual first."""
    measures = ("voos", "pct_cancelados", "pct_pontuais", "atraso_medio_min")
    return _rank_large_carriers(wide_df, measures, "pct_pontuais", threshold)


def recovery_by_carrier(
    wide_df: DataFrame, threshold: VolumeThreshold = CARRIER_THRESHOLD
) -> DataFrame:
    """Rank high-volume carriers by mean in-flight delay recovery, highest first."""
    has_recovery_data = F.col("minutos_recuperados").isNotNull()
    return _rank_large_carriers(
        wide_df,
        RECOVERY_MEASURES,
        "recuperados_medio_min",
        threshold,
        has_recovery_data,
    )


def _rank_large_carriers(
    wide_df: DataFrame,
    measures: Sequence[str],
    rank_by: str,
    threshold: VolumeThreshold,
    where: Column | None = None,
) -> DataFrame:
    carriers_df, total_legs = compute_metrics_with_total(
        wide_df, ["nome_companhia"], measures, where
    )
    min_flights = max(threshold.minimum(total_legs), 1)
    eligible_df = carriers_df.filter(F.col("voos") >= min_flights)
    return rank_all(
        eligible_df,
        [F.desc(rank_by), "nome_companhia"],
        "posicao",
        at_most=total_legs // min_flights,
    )


def delay_by_hour(legs_df: DataFrame) -> DataFrame:
    """Compute departure delay metrics by scheduled departure hour."""
    hour = F.col("hora_partida_prevista")
    return compute_delay_metrics(
        legs_df, [hour.alias("hora")], DELAY_MEASURES, where=hour.isNotNull()
    )


def delay_by_scope(legs_df: DataFrame) -> DataFrame:
    """Compute delay metrics for domestic, international and unclassified flights, highest flight count first."""
    scopes_df = compute_delay_metrics(legs_df, ["escopo_voo"], DELAY_MEASURES)
    return rank_all(
        scopes_df, [F.desc("voos"), "escopo_voo"], "posicao", at_most=len(SCOPES)
    )


def delay_by_factor(
    wide_df: DataFrame, factor_cols: Sequence[str] = FACTOR_COLUMNS
) -> DataFrame:
    """Compute the standard measures grouped by each factor independently, in a single pass."""
    unpivoted_df = _unpivot(
        wide_df, {name: name for name in factor_cols}, "factor", "factor_value"
    )
    return compute_delay_metrics(unpivoted_df, ["factor", "factor_value"])


def delay_time_series(legs_df: DataFrame) -> DataFrame:
    """Compute the standard measures per scope at daily and monthly grain, based on scheduled departure."""
    periods_df = _unpivot(
        legs_df,
        {"day": "partida_prevista_data", "month": "mes_referencia"},
        "grain",
        "period_start",
    )
    return compute_delay_metrics(periods_df, ["grain", "period_start", "escopo_voo"])


def _unpivot(
    legs_df: DataFrame, columns: dict[str, str], label: str, value: str
) -> DataFrame:
    """Emit one row per leg and `columns` entry, with the entry's key in `label` and its column's value in `value`."""
    entries = (
        F.struct(F.lit(key).alias(label), F.col(name).alias(value))
        for key, name in columns.items()
    )
    return legs_df.select("*", F.inline(F.array(*entries)))


def carrier_line_metrics(wide_df: DataFrame) -> DataFrame:
    """Compute the standard measures per carrier and line type."""
    return compute_delay_metrics(wide_df, ["nome_companhia", "descricao_tipo_linha"])


def punctuality_thresholds(
    wide_df: DataFrame, thresholds: Sequence[int] = (ON_TIME_THRESHOLD_MINUTES, 30)
) -> DataFrame:
    """Compute each carrier's on-time departure and arrival rates for each delay threshold, given in minutes."""
    agg_exprs = []
    for event, delay in (
        ("departures", F.col("atraso_partida_min")),
        ("arrivals", F.col("atraso_chegada_min")),
    ):
        on_time_pct = percentage(
            F.count_if(delay <= F.col("limit_min")), F.count(delay)
        )
        agg_exprs += [
            F.count(delay).alias(f"rated_{event}"),
            on_time_pct.alias(f"pct_{event}_on_time"),
        ]
    exploded_df = wide_df.withColumn("limit_min", F.explode(F.lit(list(thresholds))))
    return exploded_df.groupBy("nome_companhia", "limit_min").agg(*agg_exprs)


def recovery_outcomes(legs_df: DataFrame) -> DataFrame:
    """Count arrival outcomes for legs that recovered time in flight. Recovery does not imply an on-time arrival."""
    arrival_delay = F.col("atraso_chegada_min")
    return legs_df.filter(F.col("minutos_recuperados") > 0).agg(
        F.count("*").alias("recuperou_algum_minuto"),
        F.count_if(arrival_delay <= 0).alias("chegou_adiantado_ou_no_horario"),
        F.count_if(arrival_delay > 0).alias("chegou_atrasado_mesmo_assim"),
        F.count_if(arrival_delay > 15).alias("chegou_atrasado_mais_de_15"),
    )


def unrated_by_status(legs_df: DataFrame) -> DataFrame:
    """Count total legs and legs with a null departure punctuality flag, per flight status."""
    return legs_df.groupBy("situacao_voo").agg(
        F.count("*").alias("voos"),
        F.count_if(F.col("partida_pontual").isNull()).alias("partida_pontual_null"),
    )
