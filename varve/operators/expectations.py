"""Named data quality rules. Counts and quarantine share one ordered mapping of rules, so they stay consistent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]

REASON_SEPARATOR = " | "


def _fails(rule: Column) -> Column:
    """Return the rule's failure condition. A null result counts as a failure."""
    return ~rule.eqNullSafe(True)


def count_outcomes(df: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Return each rule's name, position and pass/fail row counts per group, evaluating all rules in one scan."""
    failures = [
        F.count_if(_fails(rule)).alias(f"_failed_{number}")
        for number, rule in enumerate(rules.values(), 1)
    ]
    outcomes = [
        F.struct(
            F.lit(name).alias("regra"),
            F.lit(number).alias("posicao"),
            (F.col("_rows") - F.col(f"_failed_{number}")).alias("aprovadas"),
            F.col(f"_failed_{number}").alias("reprovadas"),
        )
        for number, name in enumerate(rules, 1)
    ]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("_rows"), *failures)
        .select(*by, F.inline(F.array(*outcomes)))
    )


def failing_rows(df: DataFrame, rules: Rules, reasons_col: str) -> DataFrame:
    """Return the rows that fail any rule, with the names of all failed rules in `reasons_col`."""
    failed_rules = F.concat_ws(
        REASON_SEPARATOR, *(F.when(_fails(rule), name) for name, rule in rules.items())
    )
    return df.withColumn(reasons_col, failed_rules).filter(F.col(reasons_col) != "")
