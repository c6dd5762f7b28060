"""Silver flights: Bronze records with typed columns. All rows are preserved and no business rules are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.times import clock_time, minutes_between, parse_wall_clock
from varve.operators.frames import with_columns_once

CODE_COLUMNS = (
    "icao_empresa",
    "numero_voo",
    "codigo_di",
    "codigo_tipo_linha",
    "icao_origem",
    "icao_destino",
)
TIME_COLUMNS = ("partida_prevista", "partida_real", "chegada_prevista", "chegada_real")
DELAY_COLUMNS = ("atraso_partida_min", "atraso_chegada_min", "minutos_recuperados")

# Sentinel values for a missing timestamp and a missing reason in the source files.
ABSENT_TIME, ABSENT_REASON = "null", "N/A"


def parse_flights(bronze_df: DataFrame) -> DataFrame:
    """Parse the four timestamps, add date and time-of-day columns for each, and derive the delays."""
    time_of_day_df = bronze_df.withColumns(
        {f"{name}_hora": clock_time(F.col(name)) for name in TIME_COLUMNS}
    )
    parsed_df = with_delays(parse_times(time_of_day_df))
    time_cols = []
    for name in TIME_COLUMNS:
        time_of_day = F.when(F.col(name).isNotNull(), F.col(f"{name}_hora"))
        time_cols += [
            name,
            F.col(name).cast("date").alias(f"{name}_data"),
            time_of_day.alias(f"{name}_hora"),
        ]
    reason = F.nullif("codigo_justificativa", F.lit(ABSENT_REASON)).alias(
        "codigo_justificativa"
    )
    return parsed_df.select(
        *CODE_COLUMNS,
        *time_cols,
        "situacao_voo",
        reason,
        *DELAY_COLUMNS,
        "_arquivo_origem",
        "_ingerido_em",
    )


def parse_times(bronze_df: DataFrame) -> DataFrame:
    """Parse the four timestamps, keeping each airport's local time. Unparseable values become null."""
    return with_columns_once(
        bronze_df, {name: parse_wall_clock(F.col(name)) for name in TIME_COLUMNS}
    )


def with_delays(parsed_df: DataFrame) -> DataFrame:
    """Add departure delay, arrival delay and time recovered in flight, all in whole minutes."""
    return parsed_df.withColumns(
        {
            "atraso_partida_min": minutes_between(
                F.col("partida_prevista"), F.col("partida_real")
            ),
            "atraso_chegada_min": minutes_between(
                F.col("chegada_prevista"), F.col("chegada_real")
            ),
        }
    ).withColumn(
        "minutos_recuperados",
        F.try_subtract("atraso_partida_min", "atraso_chegada_min"),
    )
