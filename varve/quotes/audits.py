"""Post-load audits: the malformed lines behind a rejected year, and how Silver resolved conflicting duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.fixed_width import Field
from varve.quotes.records import (
    AMOUNTS,
    LAYOUT,
    QUOTE_KEY,
    flag_malformed,
    parse_fields,
    filter_well_formed_trades,
)
from varve.quotes.silver import DEDUP_ORDER_COLUMNS


def find_malformed_fields(bronze: DataFrame) -> DataFrame:
    """Return every unparseable date or amount with its source file, line number and raw text."""

    def validate_field(name: str, field: Field) -> Column:
        text = field.text("content")
        return F.struct(
            F.lit(name).alias("field"),
            text.alias("text"),
            field.is_valid(text).alias("valid"),
        )

    field_checks = F.array(
        *(
            validate_field(name, field)
            for name, field in LAYOUT.items()
            if field.is_valid
        )
    )
    return (
        flag_malformed(bronze)
        .filter("malformed")
        .select("_source_file", "_ingested_at", "line_no", F.inline(field_checks))
        .filter(~F.col("valid"))
        .drop("valid")
    )


def find_conflicting_quotes(snapshot: DataFrame) -> DataFrame:
    """Return quotes with conflicting amounts in one load, their variant count and the closing price Silver keeps."""
    variants = (
        filter_well_formed_trades(snapshot)
        .withColumns(parse_fields([*QUOTE_KEY, *AMOUNTS]))
        .groupBy(*QUOTE_KEY, "year", *AMOUNTS)
        .agg(
            F.count("*").alias("records"),
            F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("precedence"),
        )
    )
    quote_stats = variants.groupBy(*QUOTE_KEY, "year").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("variants"),
        F.min("preco_fechamento").alias("lowest_close"),
        F.max("preco_fechamento").alias("highest_close"),
        F.max_by("preco_fechamento", "precedence").alias("kept_close"),
    )
    return quote_stats.filter(F.col("variants") > 1)
