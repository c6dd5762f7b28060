"""Manage tables, descriptions and tags in the Spark catalog. All tables are external: the catalog owns no files."""

import hashlib
import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from varve.errors import DestinationError
from varve.operators.frames import literal_frame
from varve.sources.parquet import Location
from varve.sources.tables import SCHEMAS

LAYERS = ("bronze", "silver", "gold")

_TAG_PREFIX = "tag."
_DEFINITION_PROPERTY = "varve.definition"


@dataclass(frozen=True)
class TableSpec:
    """Catalog metadata for the table `layer.name`. `sources` lists its upstream tables."""

    layer: str
    name: str
    description: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    sources: Sequence[str] = ()

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"


def quoted(*parts: str) -> str:
    """Build a dot-separated SQL identifier, quoting each part with backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_table(
    spark: SparkSession,
    spec: TableSpec,
    location: Location,
    schema: StructType,
    partition_by: Collection = (),
) -> None:
    """Register an external table over the Parquet files in `location`, without copying them.

    If the schema and metadata are unchanged, this is a single atomic location update. A table that was not
    registered by this function is never replaced, since dropping it could delete its files.
    """
    name = quoted(spec.layer, spec.name)
    pattern = location.pattern
    options = location.options
    # Spark puts partition columns last on read.
    schema = StructType(sorted(schema, key=lambda column: column.name in partition_by))
    definition_hash = hashlib.sha256(
        json.dumps([asdict(spec), schema.jsonValue(), options]).encode()
    ).hexdigest()
    if spark.catalog.tableExists(name):
        registered_hash = _get_table_properties(spark, name).get(_DEFINITION_PROPERTY)
        if registered_hash is None:
            raise DestinationError(
                f"{spec.qualified_name} is taken by a table that no lake registered."
            )
        if registered_hash == definition_hash:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION :pattern", args={"pattern": pattern}
            )
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")

    bind = _SqlParameters()
    columns = ", ".join(
        f"{_column_ddl(column)} COMMENT {bind(spec.columns.get(column.name, ''))}"
        for column in schema
    )
    properties = {
        _DEFINITION_PROPERTY: definition_hash,
        **{_TAG_PREFIX + tag: value for tag, value in spec.tags.items()},
    }
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS ({bind.pairs(options)}) LOCATION {bind(pattern)} "
        f"COMMENT {bind(spec.description)} TBLPROPERTIES ({bind.pairs(properties)})",
        args=bind.values,
    )
    # Spark infers partition columns from directory names and drops their comments, so set them again.
    for column in spec.columns.keys() & partition_by:
        spark.sql(
            f"ALTER TABLE {name} ALTER COLUMN {quoted(column)} COMMENT ?",
            args=[spec.columns[column]],
        )


def list_table_tags(
    spark: SparkSession, tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return one row per table and tag. An untagged table gets a single row with a null tag."""
    rows = []
    for layer, name in tables:
        properties = sorted(_get_table_properties(spark, quoted(layer, name)).items())
        tags = [
            (key.removeprefix(_TAG_PREFIX), value)
            for key, value in properties
            if key.startswith(_TAG_PREFIX)
        ]
        rows += [(layer, name, *tag) for tag in tags or [(None, None)]]
    return literal_frame(
        spark,
        rows,
        "layer string, table_name string, tag_name string, tag_value string",
    )


def list_table_columns(
    spark: SparkSession, tables: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return each table's columns with their types and descriptions, using the `catalog_columns` schema."""
    catalog, rows = spark.catalog.currentCatalog(), []
    for table in tables:
        # Use DESCRIBE TABLE because the DataFrame schema omits partition column comments.
        comments = {
            row.col_name: row.comment
            for row in spark.sql(f"DESCRIBE TABLE {quoted(*table)}").collect()
        }
        for position, column in enumerate(spark.table(quoted(*table)).schema):
            data_type = column.dataType.simpleString()
            rows.append(
                (
                    catalog,
                    *table,
                    column.name,
                    position,
                    data_type,
                    comments.get(column.name),
                )
            )
    return literal_frame(spark, rows, SCHEMAS["catalog_columns"])


class _SqlParameters:
    """Binds a statement's string literals as named parameters so they need no escaping."""

    def __init__(self):
        self.values: dict[str, str] = {}

    def __call__(self, text: str) -> str:
        name = f"text{len(self.values)}"
        self.values[name] = text
        return f":{name}"

    def pairs(self, entries: Mapping[str, str]) -> str:
        return ", ".join(
            f"{self(key)} = {self(value)}" for key, value in entries.items()
        )


def _column_ddl(column: StructField) -> str:
    return StructType([StructField(column.name, column.dataType)]).toDDL()


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
