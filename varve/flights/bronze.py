"""Bronze flights and registries: landed CSV files ingested as all-string tables with audit columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.errors import MissingInputError
from varve.functions.delimited import Dialect
from varve.functions.text import extract_first_match
from varve.operators.frames import union_labelled
from varve.operators.lookup import lookup
from varve.sources.csv_lines import CsvFiles, CsvLayout
from varve.sources.manifest import fingerprint_files, fingerprint_lines
from varve.sources.storage import Storage, escape_glob
from varve.sources.tables import read_table
from varve.sources.text_files import (
    LATIN_1,
    UTF_8,
    find_files_without_lines,
    read_lines,
    read_whole_files,
    split_lines,
)

# Required CSV headers for each file type, mapped to their Bronze column names.
FLIGHT_LAYOUT = CsvLayout(
    {
        "ICAO Empresa Aérea": "icao_empresa",
        "Número Voo": "numero_voo",
        "Código Autorização (DI)": "codigo_di",
        "Código Tipo Linha": "codigo_tipo_linha",
        "ICAO Aeródromo Origem": "icao_origem",
        "ICAO Aeródromo Destino": "icao_destino",
        "Partida Prevista": "partida_prevista",
        "Partida Real": "partida_real",
        "Chegada Prevista": "chegada_prevista",
        "Chegada Real": "chegada_real",
        "Situação Voo": "situacao_voo",
        "Código Justificativa": "codigo_justificativa",
    }
)
CARRIER_LAYOUT = CsvLayout(
    {
        "ICAO": "icao",
        "Estrangeira": "sigla_iata",
        "Razao": "razao_social",
        "Servico": "servico",
        "Cidade": "cidade",
        "UF": "uf",
        "Ativa": "situacao",
    }
)
AIRPORT_LAYOUT = CsvLayout(
    {
        "Código OACI": "icao",
        "CIAD": "ciad",
        "Nome": "nome",
        "Município": "municipio",
        "UF": "uf",
        "Município Servido": "municipio_servido",
        "UF Servido": "uf_servido",
        "Latitude": "latitude",
        "Longitude": "longitude",
        "Altitude": "altitude",
        "Situação": "situacao",
    },
    # Disable quoting because this file uses double quotes for arcseconds in coordinates.
    Dialect(quoted=False),
)

SOURCE_FIELDS = tuple(FLIGHT_LAYOUT.columns.values())

# Landing folders for the two file types, and the regex that extracts the month from a flight file name.
FLIGHT_FOLDER = "vra"
REGISTRY_FOLDER = "referencias"
FILE_MONTH_PATTERN = r"\AVRA_(\d+)"

_AUDIT_COLUMN_RENAMES = {"file_name": "_arquivo_origem", "landed_at": "_ingerido_em"}


@dataclass(frozen=True)
class Landing:
    """Newly landed files: the `lines` of the flight files, and the `registries` as whole files."""

    lines: DataFrame
    registries: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Landing":
        return cls(
            read_table(spark, data_dir, "flight_csv_lines"),
            read_table(spark, data_dir, "registry_files"),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        landing_dir: str,
        renames: Mapping[str, str] | None = None,
    ) -> "Landing":
        """Read the flight and registry CSV files under `landing_dir`, using modification time as the landing time.

        `renames` maps non-standard registry file names to their standard names.
        """
        flight_paths, registry_paths = (
            [
                entry.path
                for entry in Storage(spark).glob(
                    f"{escape_glob(landing_dir)}/{folder}/*.csv"
                )
            ]
            for folder in (FLIGHT_FOLDER, REGISTRY_FOLDER)
        )
        if not flight_paths:
            raise MissingInputError(
                f"There are no flight files in {landing_dir}/{FLIGHT_FOLDER}."
            )
        lines = read_lines(spark, flight_paths).withColumn(
            "file_name", F.substring_index("path", "/", -1)
        )
        # Represent each empty file as one empty line, so that header validation reports it.
        lines = lines.drop("path").unionByName(
            split_lines(find_files_without_lines(spark, flight_paths), UTF_8)
        )
        registries = read_whole_files(spark, registry_paths)
        if renames:
            registries = registries.replace(dict(renames), subset="file_name")
        return cls(lines, registries)

    def manifest(self) -> DataFrame:
        """List every file with its `dataset`, size and checksum."""
        flights = fingerprint_lines(self.lines)
        registries = fingerprint_files(self.registries)
        return union_labelled(
            {FLIGHT_FOLDER: flights, REGISTRY_FOLDER: registries}, "dataset"
        )


@dataclass(frozen=True)
class RegistryFileSpec:
    """Settings for reading one registry from the landed files."""

    file_name: str
    encoding: str
    layout: CsvLayout
    audit: tuple[str, ...] = tuple(_AUDIT_COLUMN_RENAMES.values())

    def open(self, registries: DataFrame) -> CsvFiles:
        return CsvFiles(
            split_lines(
                registries.filter(F.col("file_name") == self.file_name), self.encoding
            ),
            self.layout,
        )

    def rows(self, csv_files: CsvFiles) -> DataFrame:
        """Return the registry's records. The result is empty if the file is missing or lacks a required header."""
        return bronze_rows(csv_files).select(*self.layout.columns.values(), *self.audit)


AIRPORT_FILE = RegistryFileSpec(
    "aerodromos.csv", LATIN_1, AIRPORT_LAYOUT, audit=("_ingerido_em",)
)
NATIONAL_CARRIER_FILE = RegistryFileSpec(
    "empresas_nacionais.csv", UTF_8, CARRIER_LAYOUT
)
FOREIGN_CARRIER_FILE = RegistryFileSpec(
    "empresas_estrangeiras.csv", UTF_8, CARRIER_LAYOUT
)


def bronze_rows(csv_files: CsvFiles) -> DataFrame:
    """Return one all-string row per record, with audit columns, skipping files that lack a required header."""
    return csv_files.records().withColumnsRenamed(_AUDIT_COLUMN_RENAMES)


def extract_file_month() -> Column:
    """Extract the reporting month verbatim from the source file name, or null if the name has none."""
    return extract_first_match("_arquivo_origem", FILE_MONTH_PATTERN)


def get_landed_months(incoming: DataFrame) -> DataFrame:
    """Return a lookup table of the distinct incoming `file_month` values, with a `has_landed` flag."""
    files = incoming.select("_arquivo_origem").distinct()
    return files.select(
        extract_file_month().alias("file_month"), F.lit(True).alias("has_landed")
    ).distinct()


def replace_landed_months(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the incoming rows with the existing rows of all other file months, for a full table overwrite."""
    flagged = lookup(
        existing.withColumn("file_month", extract_file_month()),
        get_landed_months(incoming),
        "file_month",
    )
    return (
        flagged.filter(F.col("has_landed").isNull())
        .select(*existing.columns)
        .unionByName(incoming)
    )
