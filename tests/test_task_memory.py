"""Flight job tasks must not buffer their entire input for a sort or an aggregation."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    csv_record,
    make_flight_csv_lines,
    make_leg_row,
    table,
    write_tables,
)
from tests.comparison import to_sorted_rows
from tests.executed import (
    find_pre_shuffle_aggregations,
    find_hash_shuffles_by,
    get_peak_write_memory,
    recorded_steps,
    find_sorts_by,
)
from tests.test_queries import check
from varve.concurrency import run_concurrently
from varve.flights.queries import airport_delay_clusters
from varve.flights.tables import BRONZE_FLIGHTS, WIDE
from varve.governance.versions import compare_versions
from varve.lake import folders
from varve.lake.catalog import TableSpec
from varve.lake.folders import MAX_OPEN_FILES, write_partitioned
from varve.lake.runs import Run
from varve.operators import sizing
from varve.operators.frames import literal_frame
from varve.plans import flights
from varve.queries import QUERIES
from varve.scratch import stage

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
SPLITS = "spark.sql.files.maxPartitionBytes"
MONTHS = [
    f"{year}-{month:02d}" for year in (2021, 2022, 2023) for month in range(1, 13)
]
NUM_FLIGHTS = 20


@pytest.fixture
def all_tables_large(monkeypatch):
    monkeypatch.setattr(sizing, "GROUP_BYTES", 1)
    monkeypatch.setattr(sizing, "UNBUFFERED_TASKS", 3)


@pytest.fixture
def steps_of(spark, awkward_dir, tmp_path, all_tables_large):
    """Return a function that checks a query against its reference SQL and returns the executed plan steps."""

    def run_query(name: str) -> list[dict]:
        with recorded_steps(spark, tmp_path / "log") as steps:
            check(spark, name, awkward_dir)
        return steps

    return run_query


@pytest.fixture
def years_dir(tmp_path, all_tables_large):
    """Write tables in which every flight appears twice a month, spanning more than MAX_OPEN_FILES months."""
    legs = [
        make_leg_row(f"{month}-05 10:00:00", number=str(number))
        for number in range(NUM_FLIGHTS)
        for month in MONTHS
    ]
    return write_tables(
        tmp_path, **{**generate_edge_case_tables(), "flight_legs": legs * 2}
    )


def test_lake_update_avoids_month_sort_and_pre_shuffle_aggregation(steps_of):
    steps = steps_of("flights_lake_update")
    assert find_sorts_by(steps, "part", "mes_referencia") == []
    assert find_pre_shuffle_aggregations(steps, "numero_voo") == []


def test_repartition_by_key_scales_with_input_size_and_shuffles_once(
    spark, monkeypatch, capsys, all_tables_large
):
    df = stage(spark.range(10_000))
    monkeypatch.setattr(sizing, "MAX_GROUP_BYTES", 1)
    for input_df in (df, df.union(df)):
        sizing.repartition_by_key(input_df, ["id"]).distinct().explain()
    base_partitions, doubled_partitions = map(
        int,
        re.findall(
            r"Exchange hashpartitioning\(id#\w+, (\d+)\)", capsys.readouterr().out
        ),
    )
    assert doubled_partitions == 2 * base_partitions


def test_write_preserves_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    df = spark.range(0, 200, 1, 1).withColumn(
        "month", F.nullif(F.col("id") % (2 * MAX_OPEN_FILES), F.lit(0))
    )
    write_partitioned(df, str(tmp_path / "rows"), "month")
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "rows"))) == to_sorted_rows(
        df
    )


def test_concurrent_and_failed_partitioned_writes_restore_session_config(
    spark, tmp_path, setting
):
    setting(SPLITS, "1m")
    df = spark.range(4).withColumn("month", F.col("id") % 2)
    failing_df = df.withColumn(
        "id",
        F.when(F.col("id") == 2, F.raise_error("lost on purpose")).otherwise(
            F.col("id")
        ),
    )
    with pytest.raises(PySparkException, match="lost on purpose"):
        run_concurrently(
            spark,
            lambda: write_partitioned(df, str(tmp_path / "good"), "month"),
            lambda: write_partitioned(failing_df, str(tmp_path / "bad"), "month"),
        )
    assert (spark.conf.get(WRITERS, None), spark.conf.get(SPLITS)) == (None, "1m")


def test_layer_reconciliation_avoids_month_sort_and_pre_shuffle_aggregation(steps_of):
    steps = steps_of("layer_reconciliation")
    assert find_sorts_by(steps, "mes_referencia") == []
    assert find_pre_shuffle_aggregations(steps, "numero_voo") == []


def test_publishing_does_not_sort_wide_table(steps_of):
    assert find_sorts_by(steps_of("flights_publish_documented"), "mes_referencia") == []


def test_duplicates_are_counted_after_shuffle(steps_of):
    assert (
        find_pre_shuffle_aggregations(steps_of("flights_duplicate_count"), "numero_voo")
        == []
    )


def test_versions_are_compared_after_shuffle(spark, lake, tmp_path, all_tables_large):
    spec = TableSpec("bronze", "reloaded")
    for load_id, values in enumerate(([1, 1, None], [None, 1, 1], [1, None, None])):
        lake.publish(
            spec,
            literal_frame(
                spark, [(value, load_id) for value in values], "id int, loaded int"
            ),
        )
    with recorded_steps(spark, tmp_path / "log") as steps:
        history = to_sorted_rows(
            compare_versions(lake.table(spec), "loaded"), "version", "same_as_previous"
        )
    assert history == [(0, None), (1, True), (2, False)]
    assert find_pre_shuffle_aggregations(steps, "id") == []


def test_wide_table_is_partitioned_by_month_without_sorting(steps_of):
    assert find_sorts_by(steps_of("flights_wide"), "mes_referencia") == []


def test_existing_and_incoming_months_are_written_without_sorting(steps_of):
    assert find_sorts_by(steps_of("flights_month_replace"), "part") == []


def test_airport_clustering_avoids_pre_shuffle_aggregation(
    spark, tmp_path, all_tables_large
):
    departures = [(day, hour) for day in range(10, 20) for hour in (10, 14, 20)]
    legs = [
        make_leg_row(f"2026-01-{day} {hour}:00:00", (30 if hour == 20 else 0, 0))
        for day, hour in departures
    ]
    delayed_leg = make_leg_row("2026-01-20 10:00:00", (30, 0))
    data_dir = write_tables(tmp_path, flight_legs=legs + [delayed_leg] * 50)
    with recorded_steps(spark, tmp_path / "log") as steps:
        delay_rates = to_sorted_rows(
            airport_delay_clusters(spark, data_dir),
            "pct_morning",
            "pct_afternoon",
            "pct_evening",
        )
    assert delay_rates == [(100 / 11, 0, 100)]
    assert find_pre_shuffle_aggregations(steps, "numero_voo") == []


def test_layer_reconciliation_does_not_hash_shuffle_by_flight_number(
    spark, lake, awkward_dir, tmp_path, all_tables_large
):
    bronze = flights.BronzeTables.from_tables(spark, awkward_dir)
    flights.load_silver_and_gold(lake, bronze, Run.start())
    with recorded_steps(spark, tmp_path / "log") as steps:
        assert (
            to_sorted_rows(flights.reconcile_layers(lake, bronze), "difference")
            == [(0,)] * 6
        )
    assert find_hash_shuffles_by(steps, "numero_voo") == []


def test_publishing_splits_month_files_only_at_task_boundaries(spark, lake, years_dir):
    QUERIES["flights_publish_documented"](spark, years_dir, lake)
    wide_df = lake.read(WIDE)
    assert wide_df.count() == NUM_FLIGHTS * len(MONTHS)
    assert len(wide_df.inputFiles()) < len(MONTHS) + sizing.estimate_num_partitions(
        wide_df
    )


def test_wide_query_splits_month_files_only_at_task_boundaries(spark, years_dir):
    wide_df = QUERIES["flights_wide"](spark, years_dir)
    assert wide_df.count() == NUM_FLIGHTS * len(MONTHS)
    assert len(wide_df.inputFiles()) < len(MONTHS) + sizing.estimate_num_partitions(
        wide_df
    )


def test_bronze_write_uses_small_tasks_despite_large_session_split_size(
    spark, lake, setting, monkeypatch
):
    num_files = 4 * spark.sparkContext.defaultParallelism
    legs_df = stage(
        spark.range(0, num_files, 1, num_files).crossJoin(
            F.broadcast(table(spark, "flight_legs", [make_leg_row()]))
        )
    )
    setting(SPLITS, "1g")
    monkeypatch.setattr(folders, "TASK_BYTES", 64 * 1024)
    bronze_df = flights.store_bronze_flights(lake, legs_df.drop("id"))
    assert bronze_df.count() == len(bronze_df.inputFiles()) == num_files
    assert spark.conf.get(SPLITS) == "1g"


def test_range_partitioning_splits_skewed_partition_and_keeps_small_ones_together(
    spark,
):
    df = spark.range(2_000).withColumn(
        "day", F.when(F.col("id") < 400, F.col("id") % 40).otherwise(40)
    )
    repartitioned_df = folders.range_partition_for_write(df, "day").select(
        "day", F.spark_partition_id().alias("task")
    )
    days, tasks = zip(*set(to_sorted_rows(repartitioned_df)))
    assert days.count(40) > len(set(tasks)) / 2
    assert len(days) < len(set(days)) + len(set(tasks))


@pytest.mark.parametrize(
    ("held", "republished"), [(MAX_OPEN_FILES, 1), (1, len(MONTHS))]
)
def test_many_months_in_one_row_group_are_merged_without_sorting(
    spark, lake, tmp_path, all_tables_large, held, republished
):
    files = [f"VRA_{month.replace('-', '')}.csv" for month in MONTHS]
    legs = [make_leg_row(number="old", file=name) for name in files[:held]] * 2
    lines = [
        line
        for name in files[:republished]
        for line in make_flight_csv_lines(name, csv_record(make_leg_row(number="new")))
    ]
    data_dir = write_tables(tmp_path, flight_legs=legs, flight_csv_lines=lines)
    with recorded_steps(spark, tmp_path / "log"):
        merged_df = QUERIES["flights_month_replace"](spark, data_dir, lake)
    expected = [(name, "new") for name in files[:republished]] + [
        (name, "old") for name in files[republished:held]
    ] * 2
    assert to_sorted_rows(merged_df, "_arquivo_origem", "numero_voo") == sorted(
        expected
    )
    assert to_sorted_rows(
        lake.table(BRONZE_FLIGHTS).history(), "version", "rows_written"
    ) == [(0, 2 * held), (1, republished)]
    assert get_peak_write_memory(tmp_path / "log") == 0


def test_skips_repartition_when_each_task_is_within_open_file_limit(
    spark, all_tables_large
):
    df = spark.range(0, 4 * (MAX_OPEN_FILES - 1), 1, 4)
    assert folders.limit_partitions_per_task(df, "id") is df


@pytest.mark.parametrize("writers", ["0", "2"])
def test_partitioned_write_avoids_sort_despite_low_session_writer_limit(
    spark, tmp_path, writers
):
    session = spark.newSession()
    session.conf.set(WRITERS, writers)
    df = session.range(0, 30, 1, 1).withColumn("year", F.col("id") % 3)
    with recorded_steps(session, tmp_path / "log"):
        write_partitioned(df, str(tmp_path / "rows"), "year")
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "rows"))) == to_sorted_rows(
        df
    )
    assert get_peak_write_memory(tmp_path / "log") == 0
    assert session.conf.get(WRITERS) == writers
