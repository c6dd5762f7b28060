"""Read Parquet datasets with schema merging across files."""

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from varve.errors import MissingInputError
from varve.sources.storage import Entry, Storage, escape_glob, build_glob

PARQUET_FILTER_OPTIONS = {"pathGlobFilter": "*.parquet"}


@dataclasses.dataclass(frozen=True)
class Location:
    """A Parquet dataset's `folders` under `root` and its reader `options`. The folder "" is the root itself."""

    root: str
    folders: Sequence[str] = ("",)
    options: Mapping[str, str] = dataclasses.field(
        default_factory=PARQUET_FILTER_OPTIONS.copy
    )

    @property
    def pattern(self) -> str:
        """A single glob matching all folders, since a catalog table can have only one path."""
        return (
            escape_glob(self.root)
            if self._endings == [""]
            else build_glob(self.root, self._endings)
        )

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the dataset. If `schema` is omitted, schema merging reads every file's footer first."""
        reader = (
            spark.read.schema(schema)
            if schema
            else spark.read.option("mergeSchema", "true")
        )
        return reader.options(**self.options).parquet(
            *(escape_glob(self.root + suffix) for suffix in self._endings)
        )

    def first_file(self, storage: Storage) -> Entry | None:
        return next(
            filter(
                None,
                (storage.first_parquet(self.root + suffix) for suffix in self._endings),
            ),
            None,
        )

    @property
    def _endings(self) -> list[str]:
        return [folder and f"/{folder}" for folder in self.folders]


def dataset_schema(spark: SparkSession, location: Location) -> StructType:
    """Return the schema of all files, merged by column name, with the partition columns last.

    Partition columns are typed as integers or dates only when that is lossless: `market=010` stays a string.
    """
    storage = Storage(spark)
    root = storage.absolute(location.root)
    sample_file = location.first_file(storage)
    if sample_file is None:
        raise MissingInputError(f"There are no Parquet files under {location.root}.")
    segments = sample_file.path.removeprefix(f"{root}/").split("/")[:-1]
    partition_depths = {
        segment.partition("=")[0]: depth
        for depth, segment in enumerate(segments)
        if "=" in segment
    }

    def resolve_field_type(field: StructField) -> StructField:
        if field.name not in partition_depths or isinstance(field.dataType, DateType):
            return field
        zero_padded_glob = f"{escape_glob(root)}/{'*/' * partition_depths[field.name]}{escape_glob(field.name)}=0?*"
        if isinstance(field.dataType, IntegralType) and not storage.glob(
            zero_padded_glob
        ):
            return field
        return StructField(field.name, StringType())

    return StructType(
        [resolve_field_type(field) for field in location.read(spark).schema]
    )


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read all Parquet files under `path` into one DataFrame, filling missing columns with null.

    If `file_column` is set, add a column of that name with each row's source file path.
    If `schema` is omitted, schema merging reads every file's footer first.
    """
    df = Location(path).read(spark, schema or dataset_schema(spark, Location(path)))
    return (
        df.withColumn(file_column, F.col("_metadata.file_path")) if file_column else df
    )
