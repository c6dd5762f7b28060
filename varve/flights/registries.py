"""Reference tables for looking up airport, carrier and operation codes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.numbers import parse_decimal_comma
from varve.functions.text import is_non_empty
from varve.operators.compare import upsert
from varve.operators.dedup import deduplicate_keep_first
from varve.operators.frames import literal_frame, union_labelled
from varve.sources.tables import SCHEMAS, read_table

# Official descriptions of the authorization and line type codes. Hardcoded because they are only published as prose.
OPERATION_CODES = {
    "codigo_di": {
        "0": "Etapa Regular",
        "2": "Etapa Extra",
        "3": "Etapa de Retorno",
        "4": "Inclusão de Etapa",
        "6": "Etapa Não Remunerada Sem Transporte de Objetos",
        "7": "Etapa de Voo de Fretamento",
        "9": "Etapa de Voo Charter",
        "D": "Etapa de Voo Duplicada",
        "E": "Etapa Não Remunerada Com Transporte de Objetos",
    },
    "codigo_tipo_linha": {
        "N": "Doméstica Mista",
        "C": "Doméstica Cargueira",
        "I": "Internacional Mista",
        "G": "Internacional Cargueira",
    },
}

REGISTRY_TABLES = (
    "airports",
    "carriers_national",
    "carriers_foreign",
    "operation_codes",
)

NATIONAL, FOREIGN = "nacional", "estrangeira"
ACTIVE_STATUS = "ATIVA"

_AIRPORT_COLUMN_RENAMES = {
    "uf": "uf_nome",
    "uf_servido": "uf_servido_nome",
    "latitude": "latitude_dms",
    "longitude": "longitude_dms",
    "altitude": "altitude_m",
}


@dataclass(frozen=True)
class Registries:
    """The Silver airport, carrier and operation code registries."""

    airports: DataFrame
    carriers: DataFrame
    codes: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Registries":
        airports, national, foreign, codes = (
            read_table(spark, data_dir, name) for name in REGISTRY_TABLES
        )
        return cls(parse_airports(airports), union_carriers(national, foreign), codes)


def build_default_operation_codes(spark: SparkSession) -> DataFrame:
    """Build the default operation codes table for runs that do not provide one."""
    rows = [
        (domain, code, text)
        for domain, codes in OPERATION_CODES.items()
        for code, text in codes.items()
    ]
    return literal_frame(spark, rows, SCHEMAS["operation_codes"])


def parse_airports(bronze: DataFrame) -> DataFrame:
    """Parse altitude as a number and rename the state and coordinate columns to show their format or unit."""
    return bronze.withColumn(
        "altitude", parse_decimal_comma(F.col("altitude"))
    ).withColumnsRenamed(_AIRPORT_COLUMN_RENAMES)


def union_carriers(national: DataFrame, foreign: DataFrame) -> DataFrame:
    """Union both carrier registries, recording each row's source registry in `origem_cadastro`."""
    audit_cols = ["_arquivo_origem", "_ingerido_em"]
    carriers = union_labelled({NATIONAL: national, FOREIGN: foreign}, "origem_cadastro")
    return carriers.select(
        *national.drop(*audit_cols).columns, "origem_cadastro", *audit_cols
    )


def deduplicate_carriers(carriers: DataFrame) -> DataFrame:
    """Keep one entry per ICAO code to prevent join fan-out, preferring active entries and breaking ties by name."""
    sort_key = F.struct(
        (~F.col("situacao").eqNullSafe(ACTIVE_STATUS)).alias("inactive"),
        "razao_social",
        "origem_cadastro",
    )
    is_active = (~F.col("chosen.inactive")).alias("ativa")
    return (
        carriers.filter(is_non_empty("icao"))
        .groupBy("icao")
        .agg(F.min(sort_key).alias("chosen"), F.count("*").alias("entries"))
        .select(
            "icao",
            "chosen.razao_social",
            "chosen.origem_cadastro",
            is_active,
            "entries",
        )
    )


def deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first entry per ICAO code, ordered by name, city and state, to prevent join fan-out."""
    entries = airports.filter(is_non_empty("icao")).select(
        "icao", "nome", "municipio", F.col("uf_nome").alias("uf")
    )
    return deduplicate_keep_first(entries, ["icao"], ["nome", "municipio", "uf"])


def upsert_airport_snapshot(existing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a new snapshot, keeping codes missing from it as `retired`. Both inputs must have one row per code."""
    return upsert(
        existing.select(*snapshot.columns), snapshot, ["icao"], only_held="retired"
    )
