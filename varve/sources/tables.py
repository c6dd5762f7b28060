"""Schemas and readers for the input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from varve.sources.storage import Storage, escape_glob

# Limit the files per micro-batch so that a failure while processing a backlog does not lose all progress.
FILES_PER_BATCH = 1000

_CARRIERS_SCHEMA = """icao string, sigla_iata string, razao_social string, servico string, cidade string, uf string,
    situacao string, _arquivo_origem string, _ingerido_em timestamp_ntz"""

SCHEMAS = {
    "quote_lines": "source_file string, loaded_at timestamp_ntz, line_no bigint, content string",
    "quote_files": "source_file string, loaded_at timestamp_ntz",
    "flight_legs": """icao_empresa string, numero_voo string, codigo_di string, codigo_tipo_linha string,
        icao_origem string, icao_destino string, partida_prevista string, partida_real string,
        chegada_prevista string, chegada_real string, situacao_voo string, codigo_justificativa string,
        _arquivo_origem string, _ingerido_em timestamp_ntz""",
    "flight_csv_lines": "file_name string, line_no bigint, content string, landed_at timestamp_ntz",
    "airports": """icao string, ciad string, nome string, municipio string, uf string, municipio_servido string,
        uf_servido string, latitude string, longitude string, altitude string, situacao string,
        _ingerido_em timestamp_ntz""",
    "carriers_national": _CARRIERS_SCHEMA,
    "carriers_foreign": _CARRIERS_SCHEMA,
    "operation_codes": "dominio string, codigo string, descricao string",
    "registry_files": "file_name string, landed_at timestamp_ntz, file_bytes binary",
    "quality_events": """event_id bigint, origin struct<update_id: string, flow_name: string>,
        event_time timestamp_ntz, event_type string, details string""",
    "lineage_events": """source_table_full_name string, target_table_full_name string, event_date date,
        entity_type string, id_usuario string""",
    "catalog_columns": """table_catalog string, table_schema string, table_name string, column_name string,
        ordinal_position int, data_type string, column_comment string""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = table_path(data_dir, name)
    # The file source requires a directory or a glob, so use a glob for single-file tables.
    source = (
        table_path(escape_glob(data_dir), f"{{{name}}}")
        if Storage(spark).is_file(path)
        else escape_glob(path)
    )
    # The default maxFileAge skips files over a week older than the newest, but late-arriving files must be processed.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(source)
