import itertools
import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from varve.concurrency import run_concurrently
from varve.errors import (
    DataQualityError,
    DestinationError,
    InvalidRequestError,
    MissingInputError,
)
from varve.governance.documentation import audit_tables
from varve.governance.versions import compare_versions
from varve.lake.catalog import TableSpec
from varve.lake.discovery import describe_datasets, discover_datasets, register_datasets
from varve.lake.export import to_json_lines
from varve.lake.partitions import PartitionedDataset
from varve.lake.sql import run_query
from varve.scratch import scratch_path, scratch_root
from varve.sources.storage import Storage, escape_glob

NUMBERS_SPEC = TableSpec(
    "silver",
    "numbers",
    "The team's numbers.",
    {"id": "It's a \\ number."},
    {"owner": "it's ${us}"},
)


def inject_failure(df):
    return df.withColumn(
        "id",
        F.when(F.col("id") == 2, F.raise_error("lost on purpose")).otherwise(
            F.col("id")
        ),
    )


def test_partitions_are_overwritten_independently_and_survive_failed_write(spark, lake):
    dataset = PartitionedDataset(
        spark, lake.path("silver", "parts"), "id bigint, part string", ("part",)
    )
    assert dataset.read().count() == 0
    assert (
        dataset.replace(spark.range(2).withColumn("part", F.concat(F.lit("0"), "id")))
        == 2
    )
    dataset.replace(spark.range(7, 8).withColumn("part", F.lit("01")))
    with pytest.raises(PySparkException, match="lost on purpose"):
        dataset.replace(inject_failure(spark.range(3)).withColumn("part", F.lit("00")))
    assert to_sorted_rows(dataset.read()) == [(0, "00"), (7, "01")]
    assert to_sorted_rows(dataset.read_folders(["part=01", "part=absent"])) == [
        (7, "01")
    ]


@pytest.mark.parametrize(
    "dies", [False, True], ids=["one rename fails", "no later rename happens"]
)
@pytest.mark.parametrize("renames", range(4))
def test_interrupted_swap_leaves_all_partitions_readable(
    spark, lake, monkeypatch, renames, dies
):
    dataset = PartitionedDataset(
        spark,
        lake.path("silver", "parts"),
        "load int, year int, day int",
        ("year", "day"),
    )
    original_move = Storage.move
    attempts = itertools.count()

    def make_batch(load_id: int, days: int = 2):
        return spark.range(days).selectExpr(
            f"{load_id} AS load", "2024 AS year", "int(id) AS day"
        )

    def failing_move(*args):
        if (attempt := next(attempts)) == renames or (dies and attempt > renames):
            raise InterruptedError
        original_move(*args)

    dataset.replace(make_batch(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "move", failing_move)
        dataset.replace(make_batch(2))
    expected = [(0, 2 if dies and renames > 1 else 1), (1, 1)]
    register_datasets(lake)
    for df in (
        dataset.read(),
        dataset.read_folders(dataset.folders()),
        spark.table("silver.parts"),
    ):
        assert to_sorted_rows(df, "day", "load") == expected

    dataset.replace(make_batch(3, days=1))
    assert to_sorted_rows(
        spark.read.parquet(escape_glob(dataset.path)), "day", "load"
    ) == [(0, 3), (1, 1)]


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, lake):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            yield batch

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    published_df = lake.publish(NUMBERS_SPEC, df, expected_rows=50_000)
    assert published_df.count() == published_df.distinct().count() == 50_000


def test_concurrent_steps_all_finish_before_failure_is_raised(spark, lake):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(MissingInputError):
        run_concurrently(
            spark,
            lambda: lake.read_log("quality_events"),
            lambda: lake.publish(NUMBERS_SPEC, spark.range(2)),
        )
    assert lake.read(NUMBERS_SPEC).count() == 2


def test_existing_file_is_rejected_as_destination(spark, lake):
    lake.storage.create_text(lake.path("taken"), "keep me")
    with pytest.raises(DestinationError):
        PartitionedDataset(spark, lake.path("taken"), "id bigint", ("id",)).replace(
            spark.range(1)
        )
    with pytest.raises(DestinationError):
        lake.storage.create_text(lake.path("taken"), "other")
    assert lake.storage.read_text(lake.path("taken")) == "keep me"


def test_table_name_resolves_to_latest_committed_version(spark, lake):
    lake.publish(NUMBERS_SPEC, spark.range(1))
    lake.publish(NUMBERS_SPEC, spark.range(2))
    with pytest.raises(PySparkException, match="lost on purpose"):
        lake.publish(NUMBERS_SPEC, inject_failure(spark.range(3)))
    with pytest.raises(DataQualityError, match="4 rows instead of 5"):
        lake.publish(NUMBERS_SPEC, spark.range(4), expected_rows=5)

    table = lake.table(NUMBERS_SPEC)
    assert spark.table("silver.numbers").count() == lake.read(NUMBERS_SPEC).count() == 2
    assert to_sorted_rows(table.history(), "version", "operation", "rows_written") == [
        (0, "full_refresh", 1),
        (1, "full_refresh", 2),
    ]
    assert to_sorted_rows(table.read(0)) == [(0,)]
    with pytest.raises(MissingInputError):
        table.read(2)


def test_versions_are_compared_as_row_multisets(spark, lake):
    for load_id, values in enumerate(
        ["1, 1, NULL", "NULL, 1, 1", "1, NULL, NULL", "1, NULL"]
    ):
        lake.publish(
            NUMBERS_SPEC,
            spark.sql(f"SELECT explode(array({values})) AS id, {load_id} AS loaded"),
        )
    comparison_df = compare_versions(lake.table(NUMBERS_SPEC), "loaded")
    assert to_sorted_rows(
        comparison_df, "version", "same_as_previous", "is_current"
    ) == [
        (0, None, False),
        (1, True, False),
        (2, False, False),
        (3, False, True),
    ]


def test_table_metadata_is_updated_on_publish_and_restored_by_discovery(spark, lake):
    lake.publish(replace(NUMBERS_SPEC, tags={"dropped": "later"}), spark.range(1))
    lake.publish(NUMBERS_SPEC, spark.range(2).withColumn("undescribed", F.lit(0)))
    expected = [("silver", "numbers", "owner", "it's ${us}", 2, 1)]
    assert to_sorted_rows(audit_tables(spark, [("silver", "numbers")])) == expected

    spark.sql("DROP TABLE silver.numbers")
    register_datasets(lake)
    assert to_sorted_rows(audit_tables(spark, [("silver", "numbers")])) == expected
    assert (
        spark.catalog.getTable("silver.numbers").description == NUMBERS_SPEC.description
    )
    assert (
        spark.catalog.listColumns("silver.numbers")[0].description
        == NUMBERS_SPEC.columns["id"]
    )


def test_publish_does_not_drop_managed_table(spark, lake):
    spark.sql("CREATE DATABASE IF NOT EXISTS private")
    spark.range(3).write.saveAsTable("private.owned")
    with pytest.raises(DestinationError):
        lake.publish(TableSpec("private", "owned"), spark.range(1))
    assert spark.table("private.owned").count() == 3


def test_discovery_infers_datasets_from_directory_layout(spark, lake):
    folders = [
        "bronze/cotacoes/year=2025",
        "silver",
        "gold/day=2026-01-01",
        'bronze/o"dd name',
    ]
    for row_count, folder in enumerate(folders, 1):
        spark.range(row_count).write.parquet(lake.path(folder))
    lake.storage.create_text(
        lake.path("silver", "notes", "readme.txt"), "no Parquet here"
    )
    assert to_sorted_rows(
        describe_datasets(lake),
        "qualified_name",
        "dataset",
        "row_count",
        "column_count",
    ) == [
        ("bronze.cotacoes", "cotacoes", 1, 2),
        ("bronze.o_dd_name", 'o"dd name', 4, 1),
        ("gold.data", "data", 3, 2),
        ("silver.data", "data", 2, 1),
    ]

    for folder in ("silver/later", "bronze/cotacoes/year=2026"):
        spark.range(5).write.parquet(lake.path(folder))
    spark.range(5).write.parquet(lake.path("gold"), mode="append")
    counts = dict(
        to_sorted_rows(describe_datasets(lake), "qualified_name", "row_count")
    )
    assert counts == {
        "bronze.cotacoes": 6,
        "bronze.o_dd_name": 4,
        "gold.data": 8,
        "silver.data": 2,
        "silver.later": 5,
    }


def test_discovery_handles_special_column_names_and_nested_types(spark, lake):
    df = spark.sql(
        "SELECT 1 AS `a b.c`, named_struct('x:y', array(1.5)) AS `select`, map('k', 'v') AS `é```"
    )
    df.write.parquet(lake.path("silver", "nested"))
    register_datasets(lake)
    assert spark.sql('SELECT * FROM "silver"."nested"').collect() == df.collect()


def test_discovery_fails_on_missing_lake_or_case_insensitive_name_collision(
    spark, lake
):
    with pytest.raises(MissingInputError):
        discover_datasets(lake)
    for name in ("Quotes", "quotes"):
        spark.range(1).write.parquet(lake.path("gold", name))
    with pytest.raises(DestinationError, match="Quotes, quotes"):
        discover_datasets(lake)


@pytest.mark.parametrize(
    ("cap", "ids", "truncated"), [(2, [49, 48], True), (3, [49, 48, 47], False)]
)
def test_row_limit_preserves_query_order(spark, cap, ids, truncated):
    sql = "WITH big AS (SELECT * FROM range(50) WHERE id > :low) SELECT id, id FROM big ORDER BY 1 DESC;"
    result = run_query(spark, sql, {"low": 46}, cap)
    assert result.columns == [("id", "bigint"), ("id", "bigint")]
    assert result.rows.collect() == [
        (value, value, row_no, truncated) for row_no, value in enumerate(ids, 1)
    ]


def test_query_parameters_are_bound_as_literals(spark):
    params = {
        "text": "x' OR '1'='1",
        "items": ["a", "b'"],
        "day": date(2024, 1, 2),
        "nothing": None,
    }
    assert run_query(
        spark, "SELECT :text, :items, :day, :nothing", params
    ).rows.first()[:4] == tuple(params.values())


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE silver.numbers",
        "INSERT INTO silver.numbers VALUES (9)",
        "WITH one AS (SELECT 9) INSERT INTO silver.numbers SELECT * FROM one",
        "FROM range(1) INSERT INTO silver.numbers SELECT id",
        "SELECT 1; DROP TABLE silver.numbers",
        "EXECUTE IMMEDIATE 'DROP TABLE silver.numbers'",
        "BEGIN DROP TABLE silver.numbers; END",
        "RESET",
        "SELECT FROM",
        " ",
    ],
)
def test_run_query_requires_single_read_only_query(spark, lake, sql):
    lake.publish(NUMBERS_SPEC, spark.range(1, numPartitions=1))
    with pytest.raises(InvalidRequestError):
        run_query(spark, sql)
    assert spark.table("silver.numbers").count() == 1


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT TRANSFORM(id) USING 'touch {file}' AS (x) FROM range(1)",
        "WITH run AS (FROM range(1) MAP id USING 'touch {file}' AS x) SELECT 1 WHERE EXISTS (SELECT * FROM run)",
        "SELECT reflect({call})",
        "SELECT * FROM range(1) ORDER BY (SELECT max(try_reflect({call})))",
        "SELECT transform(array(1), x -> IDENTIFIER('java_' || 'method')({call})) FROM VALUES (1)",
        "VALUES (reflect({call}))",
        "SELECT * FROM range(length(reflect({call})))",
    ],
)
def test_external_code_execution_is_rejected_without_side_effects(spark, tmp_path, sql):
    reflect_args = "'java.lang.System', 'setProperty', 'varve.test', 'changed'"
    with pytest.raises(InvalidRequestError):
        run_query(spark, sql.format(file=tmp_path / "made", call=reflect_args))
    assert not (tmp_path / "made").exists()
    assert spark.sql(
        "SELECT reflect('java.lang.System', 'getProperty', 'varve.test', 'same')"
    ).first() == ("same",)


def test_duplicate_column_names_are_suffixed_and_safe_keyword_uses_are_allowed(spark):
    result = run_query(
        spark,
        "SELECT 'reflect(' AS a, 2 AS A, 3 AS a_2, transform(array(4), x -> x) AS row_no",
    )
    exported_row = json.loads(to_json_lines(result.rows).first()[0])
    assert exported_row == {
        "a": "reflect(",
        "A_3": 2,
        "a_2": 3,
        "row_no_2": [4],
        "row_no": 1,
        "truncated": False,
    }
    assert (
        to_json_lines(spark.sql("SELECT 1 AS id, 2 AS id")).first()[0]
        == '{"id":1,"id_2":2}'
    )


@pytest.mark.parametrize("cap", [0, 100_001])
def test_out_of_range_max_rows_is_rejected(spark, cap):
    with pytest.raises(InvalidRequestError):
        run_query(spark, "SELECT 1", max_rows=cap)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_outside_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(scratch_root(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(DestinationError, match="spark.checkpoint.dir"):
        scratch_root(make_stub_session("yarn"))
