"""The data contract for Silver flights: nine rules that warn and quarantine, but never drop a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.flights.gold import CANCELLED, FLOWN, is_plausible_delay
from varve.flights.registries import Registries
from varve.operators.expectations import Rules, count_outcomes, failing_rows
from varve.operators.lookup import flag_registered


def build_flight_rules() -> Rules:
    """Return the data quality rules keyed by name, in reporting order."""

    def is_arrival_after_departure(suffix: str) -> Column:
        # Times are local to each airport, and the source files have no time zones to convert them with.
        return F.coalesce(
            F.col(f"chegada_{suffix}") > F.col(f"partida_{suffix}"), F.lit(True)
        )

    return {
        "horarios_previstos_presentes": F.col("partida_prevista").isNotNull()
        & F.col("chegada_prevista").isNotNull(),
        "situacao_voo_conhecida": F.col("situacao_voo").isin(FLOWN, CANCELLED),
        "chegada_prevista_depois_da_partida_prevista": is_arrival_after_departure(
            "prevista"
        ),
        "chegada_real_depois_da_partida_real": is_arrival_after_departure("real"),
        "atraso_partida_plausivel": is_plausible_delay("atraso_partida_min"),
        "atraso_chegada_plausivel": is_plausible_delay("atraso_chegada_min"),
        "empresa_no_cadastro_anac": F.col("empresa_no_cadastro"),
        "aeroporto_origem_no_cadastro_anac": F.col("origem_no_cadastro"),
        "aeroporto_destino_no_cadastro_anac": F.col("destino_no_cadastro"),
    }


def with_registry_flags(silver: DataFrame, registries: Registries) -> DataFrame:
    """Flag whether each row's origin, destination and carrier exist in the registries."""
    flagged = flag_registered(
        silver, "icao_origem", registries.airports, "icao", "origem_no_cadastro"
    )
    flagged = flag_registered(
        flagged, "icao_destino", registries.airports, "icao", "destino_no_cadastro"
    )
    return flag_registered(
        flagged, "icao_empresa", registries.carriers, "icao", "empresa_no_cadastro"
    )


def count_rule_results(
    silver: DataFrame, registries: Registries, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that pass and fail each rule, overall or per group."""
    return count_outcomes(
        with_registry_flags(silver, registries), build_flight_rules(), by
    )


def build_quarantine(silver: DataFrame, registries: Registries) -> DataFrame:
    """Return a copy of every row that violates a rule, with all its failure reasons."""
    return failing_rows(
        with_registry_flags(silver, registries),
        build_flight_rules(),
        "motivos_quarentena",
    )


def count_quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Return the row count, file count and date range per combination of reasons, so each can be triaged once."""
    return quarantine.groupBy("motivos_quarentena").agg(
        F.count("*").alias("row_count"),
        F.countDistinct("_arquivo_origem").alias("file_count"),
        F.min("partida_prevista_data").alias("first_day"),
        F.max("partida_prevista_data").alias("last_day"),
    )
