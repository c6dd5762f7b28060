"""Gold flights: business rules, the airport dimension, the fact table and the wide reporting table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.flights.registries import (
    Registries,
    deduplicate_airports,
    deduplicate_carriers,
)
from varve.flights.silver import CODE_COLUMNS, DELAY_COLUMNS, TIME_COLUMNS, with_delays
from varve.functions.text import is_non_empty, name_or_placeholder, format_pair_label
from varve.functions.times import clock_time
from varve.operators.lookup import distinct_keys, lookup
from varve.operators.sizing import repartition_by_key

# Deduplication key for a flight leg. It excludes the reason code and the source file.
LEG_KEY = (*CODE_COLUMNS, *TIME_COLUMNS, "situacao_voo")

# Business rules: thresholds in minutes, statuses, line types by scope, and the ICAO prefixes of domestic airports.
ON_TIME_THRESHOLD_MINUTES = 15
PLAUSIBLE_DELAY_RANGE = (-120, 1440)
FLOWN, CANCELLED = "REALIZADO", "CANCELADO"
DOMESTIC_LINES = ("N", "C")
INTERNATIONAL_LINES = ("I", "G")
DOMESTIC_ICAO_PREFIXES = ("SB", "SD", "SI", "SJ", "SN", "SS", "SW")

# Display labels used in the Gold tables.
SCOPES = DOMESTIC, INTERNATIONAL, UNCLASSIFIED = (
    "Domestico",
    "Internacional",
    "Nao classificado",
)
HOME, ABROAD = "Brasil", "Exterior"
WEEKDAYS = ("domingo", "segunda", "terca", "quarta", "quinta", "sexta", "sabado")
UNKNOWN_CARRIER = "COMPANHIA NAO CADASTRADA"
UNKNOWN_AIRPORT = "AEROPORTO FORA DO CADASTRO ANAC"
UNKNOWN_CODE = "Codigo nao catalogado"

CODE_DESCRIPTION_COLUMNS = {
    "codigo_di": "descricao_di",
    "codigo_tipo_linha": "descricao_tipo_linha",
}

_AIRPORT_COLUMNS = (
    "icao_aeroporto",
    "nome_aeroporto",
    "municipio_aeroporto",
    "uf_aeroporto",
)
_OPERATION_COLUMNS = (
    "numero_voo",
    "codigo_di",
    "descricao_di",
    "codigo_tipo_linha",
    "descricao_tipo_linha",
    "escopo_voo",
)
_CALENDAR_COLUMNS = (
    "partida_prevista_data",
    "partida_prevista_hora",
    "hora_partida_prevista",
    "dia_semana",
    "mes_referencia",
)
_RATING_COLUMNS = ("atraso_fora_de_faixa", "partida_pontual", "chegada_pontual")
_PERFORMANCE_COLUMNS = (
    TIME_COLUMNS[0],
    *_CALENDAR_COLUMNS,
    *TIME_COLUMNS[1:],
    *DELAY_COLUMNS,
    *_RATING_COLUMNS,
    "situacao_voo",
)


def is_plausible_delay(delay_col: str) -> Column:
    """Check that a delay is null or within the plausible range. Outliers indicate a wrong date in the source."""
    return F.coalesce(F.col(delay_col).between(*PLAUSIBLE_DELAY_RANGE), F.lit(True))


def deduplicate_legs(silver: DataFrame) -> DataFrame:
    """Return the distinct leg keys. Only the key is shuffled, since all other leg columns are derived from it."""
    return repartition_by_key(silver.select(*LEG_KEY), LEG_KEY).distinct()


def deduplicate_and_partition_legs(silver: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate_legs`, range-partitioned by month and then by flight.

    The legs of a flight share most of their values, so they compress far better in a shuffle and in Parquet when
    co-located than when hash-partitioned. Each task also writes to few month partitions, however many years the
    table spans.
    """
    keys_with_month = silver.select(_scheduled_month().alias("_month"), *LEG_KEY)
    return (
        repartition_by_key(keys_with_month, keys_with_month.columns, in_ranges=True)
        .distinct()
        .drop("_month")
    )


def with_ratings(
    leg_keys: DataFrame, threshold_minutes: int = ON_TIME_THRESHOLD_MINUTES
) -> DataFrame:
    """Add the columns that need no registry lookup: delays, on-time flags, scope, route and calendar attributes.

    One implausible delay makes the leg's timestamps unreliable, so all three delay columns are nulled; the row is kept.
    """
    is_implausible = F.col("atraso_fora_de_faixa")
    departure = F.col("partida_prevista")
    line_type = F.col("codigo_tipo_linha")
    departure_date = departure.cast("date")
    scope = (
        F.when(line_type.isin(*DOMESTIC_LINES), DOMESTIC)
        .when(line_type.isin(*INTERNATIONAL_LINES), INTERNATIONAL)
        .otherwise(UNCLASSIFIED)
    )
    return (
        with_delays(leg_keys)
        .withColumn(
            "atraso_fora_de_faixa",
            ~(
                is_plausible_delay("atraso_partida_min")
                & is_plausible_delay("atraso_chegada_min")
            ),
        )
        .withColumns(
            {name: F.when(~is_implausible, F.col(name)) for name in DELAY_COLUMNS}
        )
        .withColumns(
            {
                "partida_pontual": F.col("atraso_partida_min") <= threshold_minutes,
                "chegada_pontual": F.col("atraso_chegada_min") <= threshold_minutes,
                "voo_cancelado": F.col("situacao_voo") == CANCELLED,
                "voo_realizado": F.col("situacao_voo") == FLOWN,
                "escopo_voo": scope,
                "rota": format_pair_label(F.col("icao_origem"), F.col("icao_destino")),
                "partida_prevista_data": departure_date,
                "partida_prevista_hora": clock_time(departure),
                "hora_partida_prevista": F.hour(departure),
                "dia_semana": F.get(
                    F.lit(list(WEEKDAYS)), F.dayofweek(departure_date) - 1
                ),
                "mes_referencia": _scheduled_month(),
            }
        )
    )


def build_rated_legs(silver: DataFrame) -> DataFrame:
    """Deduplicate legs and add on-time metrics, for analyses that need no names from the registries."""
    return with_ratings(deduplicate_legs(silver))


def build_fact(legs: DataFrame, registries: Registries) -> DataFrame:
    """Build the fact table by enriching rated legs with carrier names and operation code descriptions."""
    carriers = deduplicate_carriers(registries.carriers).select(
        F.col("icao").alias("icao_empresa"),
        "razao_social",
        F.col("origem_cadastro").alias("cadastro_companhia"),
    )
    fact = lookup(legs, carriers, "icao_empresa").withColumn(
        "nome_companhia",
        name_or_placeholder(
            F.col("razao_social"), UNKNOWN_CARRIER, F.col("icao_empresa")
        ),
    )
    for code_col, description_col in CODE_DESCRIPTION_COLUMNS.items():
        grouped_codes = registries.codes.filter(F.col("dominio") == code_col).groupBy(
            F.col("codigo").alias(code_col)
        )
        fact = lookup(
            fact, grouped_codes.agg(F.min("descricao").alias(description_col)), code_col
        )
        fact = fact.withColumn(
            description_col,
            name_or_placeholder(F.col(description_col), UNKNOWN_CODE, F.col(code_col)),
        )
    carrier_cols = ("icao_empresa", "nome_companhia", "cadastro_companhia")
    route_cols = ("icao_origem", "icao_destino", "rota")
    return fact.select(
        *carrier_cols,
        *_OPERATION_COLUMNS,
        *route_cols,
        *_PERFORMANCE_COLUMNS,
        "voo_cancelado",
        "voo_realizado",
    )


def get_registered_airports(airports: DataFrame) -> DataFrame:
    """Deduplicate the airport registry by code and rename its columns to match the dimension."""
    return deduplicate_airports(airports).toDF(*_AIRPORT_COLUMNS)


def build_airport_dimension(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build one row per airport code in `flights`. Sourcing the codes from the flights ensures referential integrity."""
    codes = distinct_keys(flights, ["icao_origem", "icao_destino"], "icao_aeroporto")
    registered_airports = get_registered_airports(airports).withColumn(
        "registered", F.lit(True)
    )
    return lookup(codes, registered_airports, "icao_aeroporto").select(
        "icao_aeroporto",
        _airport_name("nome_aeroporto", "icao_aeroporto").alias("nome_aeroporto"),
        "municipio_aeroporto",
        "uf_aeroporto",
        _airport_country("icao_aeroporto").alias("pais_aeroporto"),
        F.col("registered").isNotNull().alias("no_cadastro_anac"),
    )


def build_wide(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Denormalize the fact table with origin and destination airport attributes.

    `airports` can be the stored dimension or the output of `get_registered_airports`. The result is the same,
    because the dimension derives an unregistered airport's attributes from its code.
    """
    wide, airport_cols = fact, []
    for endpoint in ("origem", "destino"):
        endpoint_cols = [
            f"{prefix}_{endpoint}"
            for prefix in ("icao", "nome_aeroporto", "municipio", "uf", "pais")
        ]
        code_col, name_col, city_col, state_col, country_col = endpoint_cols
        wide = lookup(
            wide,
            airports.select(*_AIRPORT_COLUMNS).toDF(
                code_col, name_col, city_col, state_col
            ),
            code_col,
        )
        wide = wide.withColumns(
            {
                name_col: _airport_name(name_col, code_col),
                country_col: _airport_country(code_col),
            }
        )
        airport_cols += endpoint_cols
    city_pair = format_pair_label(
        F.coalesce("municipio_origem", "icao_origem"),
        F.coalesce("municipio_destino", "icao_destino"),
    )
    route_cols = (F.col("rota").alias("rota_icao"), city_pair.alias("rota_municipios"))
    carrier_cols = ("icao_empresa", "nome_companhia")
    return wide.select(
        *carrier_cols,
        *_OPERATION_COLUMNS,
        *airport_cols,
        *route_cols,
        *_PERFORMANCE_COLUMNS,
        "voo_realizado",
        "voo_cancelado",
    )


def _scheduled_month() -> Column:
    return F.trunc(F.col("partida_prevista").cast("date"), "month")


def _airport_name(name_col: str, code_col: str) -> Column:
    return F.when(
        is_non_empty(code_col),
        name_or_placeholder(F.col(name_col), UNKNOWN_AIRPORT, F.col(code_col)),
    )


def _airport_country(code_col: str) -> Column:
    return F.when(F.substring(code_col, 1, 2).isin(*DOMESTIC_ICAO_PREFIXES), HOME).when(
        is_non_empty(code_col), ABROAD
    )
