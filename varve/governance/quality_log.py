"""Event log for data-contract runs (called updates in the log). Rule results are stored as JSON in progress events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.json_values import extract_json_objects
from varve.functions.numbers import WIDE_INTEGER_TYPE, percentage
from varve.lake.runs import Run

PROGRESS_EVENT_TYPE = "flow_progress"

# JSON path to the rule results in an event's details, and a mapping of report column to (JSON key, data type).
_RESULTS_PATH = (PROGRESS_EVENT_TYPE, "data_quality", "expectations")
_RESULT_FIELDS = {
    "regra": ("name", "string"),
    "dataset": ("dataset", "string"),
    "aprovadas": ("passed_records", "bigint"),
    "reprovadas": ("failed_records", "bigint"),
}


def build_progress_event(counts_df: DataFrame, dataset: str, run: Run) -> DataFrame:
    """Build a single progress event for a run from `counts_df`, which has one row per rule."""
    result = F.struct(
        *(F.col(column).alias(key) for column, (key, _) in _RESULT_FIELDS.items())
    )
    details = F.sort_array(F.collect_list(result))
    for key in reversed(_RESULTS_PATH):
        details = F.struct(details.alias(key))
    return counts_df.withColumn("dataset", F.lit(dataset)).agg(
        F.xxhash64(F.lit(run.id), F.lit(dataset), run.time).alias("event_id"),
        F.struct(
            F.lit(run.id).alias("update_id"), F.lit(dataset).alias("flow_name")
        ).alias("origin"),
        run.time.alias("event_time"),
        F.lit(PROGRESS_EVENT_TYPE).alias("event_type"),
        F.to_json(details).alias("details"),
    )


def parse_rule_results(events_df: DataFrame) -> DataFrame:
    """Extract every rule result with its `update_id` and `event_time`. Events with malformed details are skipped."""
    result = F.from_json(
        "result",
        ", ".join(f"{key} {data_type}" for key, data_type in _RESULT_FIELDS.values()),
    )
    json_results = extract_json_objects(F.col("details"), _RESULTS_PATH)
    return (
        events_df.filter(F.col("event_type") == PROGRESS_EVENT_TYPE)
        .select(
            "origin.update_id", "event_time", F.explode(json_results).alias("result")
        )
        .select(
            "update_id", "event_time", F.inline(F.array(result)).alias(*_RESULT_FIELDS)
        )
    )


def get_latest_results(events_df: DataFrame) -> DataFrame:
    """Return the rule results of the update that logged the most recent event of any type."""
    latest_update_df = (
        events_df.orderBy(F.desc("event_time"), F.desc("event_id"))
        .limit(1)
        .select("origin.update_id")
    )
    results_df = parse_rule_results(
        events_df.filter(F.col("origin.update_id") == latest_update_df.scalar())
    )
    return results_df.select(*_RESULT_FIELDS, _failure_rate().alias("pct_reprovado"))


def aggregate_monthly_results(events_df: DataFrame) -> DataFrame:
    """Sum results by month, dataset and rule. Missing counts are treated as 0; sums that overflow bigint are null."""
    month = F.trunc(F.col("event_time").cast("date"), "month").alias("month_start")
    count_columns = ("aprovadas", "reprovadas")
    sums = (
        F.sum(F.coalesce(name, F.lit(0)).cast(WIDE_INTEGER_TYPE)).alias(name)
        for name in count_columns
    )
    return (
        parse_rule_results(events_df)
        .groupBy(month, "dataset", "regra")
        .agg(F.countDistinct("update_id").alias("updates"), *sums)
        .withColumn("pct_reprovado", _failure_rate())
        .withColumns({name: F.col(name).try_cast("bigint") for name in count_columns})
    )


def _failure_rate() -> Column:
    return percentage(
        F.col("reprovadas"),
        F.col("aprovadas").cast(WIDE_INTEGER_TYPE) + F.col("reprovadas"),
    )
