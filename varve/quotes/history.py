"""Load history per year and change detection between Bronze snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.frames import with_columns_once
from varve.operators.lookup import lookup
from varve.quotes.records import (
    AMOUNTS,
    QUOTE_KEY,
    parse_fields,
    filter_well_formed_trades,
)
from varve.quotes.years import broadcast_years
from varve.scratch import checkpoint


def load_history(bronze: DataFrame) -> DataFrame:
    """List each year's loads as zero-based versions, with their file and row counts."""
    loads = (
        bronze.groupBy("year", "_source_file", F.col("_ingested_at").alias("loaded_at"))
        .count()
        .filter(F.col("year").isNotNull())
        .groupBy("year", "loaded_at")
        .agg(F.count("*").alias("file_count"), F.sum("count").alias("rows_written"))
    )
    year_window = Window.partitionBy("year").orderBy("loaded_at")
    return loads.select(
        "year",
        (F.row_number().over(year_window) - 1).alias("version"),
        "loaded_at",
        "file_count",
        "rows_written",
        F.lead("loaded_at").over(year_window).isNull().alias("is_current"),
    )


def compare_first_and_current(bronze: DataFrame) -> DataFrame:
    """Compare each year's first and current snapshots, counting the lines in only one of them, duplicates included."""
    year_summary = checkpoint(
        load_history(bronze)
        .groupBy("year")
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("current_loaded_at"),
            F.min_by("rows_written", "loaded_at").alias("first_rows"),
            F.max_by("rows_written", "loaded_at").alias("current_rows"),
        )
    )
    in_first, in_current = (
        F.col("_ingested_at") == F.col(f"{load}_loaded_at")
        for load in ("first", "current")
    )
    count_diff = F.col("surplus")
    differences = (
        bronze.join(broadcast_years(year_summary), "year")
        .filter(in_first != in_current)
        .groupBy("year", "content")
        .agg(F.sum(F.when(in_first, 1).otherwise(-1)).alias("surplus"))
        .groupBy("year")
        .agg(
            F.sum(F.when(count_diff > 0, count_diff)).alias("only_in_first"),
            F.sum(F.when(count_diff < 0, -count_diff)).alias("only_in_current"),
        )
    )
    return (
        year_summary.join(broadcast_years(differences), "year", "left")
        .fillna({"only_in_first": 0, "only_in_current": 0})
        .withColumn("identical", F.col("only_in_first") + F.col("only_in_current") == 0)
    )


def reload_changes(bronze: DataFrame) -> DataFrame:
    """Return the quotes each load `added`, `removed` or `corrected` relative to the year's previous load.

    Each trade is exploded into up to two comparisons: as the new side for its own load and as the old side for the
    next. A single aggregation then deduplicates both sides, which shuffles the lines without a self-join.
    Malformed trades are skipped.
    """
    reloaded = lookup(
        bronze, _assign_load_comparisons(bronze), ["year", "_ingested_at"], "inner"
    )
    record = F.struct("_source_file", "content")
    pairs = (
        filter_well_formed_trades(reloaded)
        .withColumns(parse_fields(QUOTE_KEY))
        .select("*", F.inline("comparisons"))
        .groupBy("year", "loaded_at", *QUOTE_KEY)
        .agg(
            *(
                F.max(F.when(F.col("side") == side, record))["content"].alias(side)
                for side in ("old", "new")
            )
        )
    )

    def parse_amounts(side: str) -> Column:
        values = (
            value.alias(name) for name, value in parse_fields(AMOUNTS, side).items()
        )
        return F.when(F.col(side).isNotNull(), F.struct(*values))

    old, new = F.col("old"), F.col("new")
    differs = ~old.eqNullSafe(new)
    changed = with_columns_once(
        pairs.filter(differs),
        {"old": parse_amounts("old"), "new": parse_amounts("new")},
    ).filter(differs)
    return changed.select(
        "year",
        "loaded_at",
        *QUOTE_KEY,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("corrected")
        .alias("change"),
        old["preco_fechamento"].alias("old_close"),
        new["preco_fechamento"].alias("new_close"),
    )


def _assign_load_comparisons(bronze: DataFrame) -> DataFrame:
    """List the comparisons for each load of a reloaded year, as structs of the later load's timestamp and a side."""
    year_window = Window.partitionBy("year").orderBy("loaded_at")
    loads = load_history(bronze).withColumn(
        "next_load", F.lead("loaded_at").over(year_window)
    )
    as_new = F.when(
        F.col("version") > 0, F.struct("loaded_at", F.lit("new").alias("side"))
    )
    as_old = F.when(
        ~F.col("is_current"),
        F.struct(F.col("next_load").alias("loaded_at"), F.lit("old").alias("side")),
    )
    return loads.select(
        "year",
        F.col("loaded_at").alias("_ingested_at"),
        F.array_compact(F.array(as_new, as_old)).alias("comparisons"),
    ).filter(F.size("comparisons") > 0)
