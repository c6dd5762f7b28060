"""Export results as JSON Lines."""

from pyspark.sql import DataFrame

from varve.functions.json_values import row_to_json
from varve.operators.frames import unique_names
from varve.sources.storage import escape_glob


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row losslessly to a JSON object in `json_line`. Duplicate column names get a numeric suffix."""
    renamed_df = df.toDF(*unique_names(df.columns))
    return renamed_df.select(row_to_json(renamed_df.schema).alias("json_line"))


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as UTF-8 JSON Lines to the new directory `path` and return the lines read back from storage."""
    to_json_lines(df).write.text(path, lineSep="\n")
    return df.sparkSession.read.text(escape_glob(path), lineSep="\n").toDF("json_line")
