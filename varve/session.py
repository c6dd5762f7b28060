"""SparkSession configuration shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Allow ANSI double-quoted identifiers, such as "gold"."candles", in user SQL.
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    # Parsing costs far more than opening a file, so keep input splits small enough to use every core.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs share parsing stages. Caching the generated classes also preserves their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("varve").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
