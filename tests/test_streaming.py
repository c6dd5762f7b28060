"""Streaming jobs must converge to the batch result regardless of arrival order or restarts."""

import os
import random
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    make_leg_row,
    make_quote_lines,
    table,
    make_trade_record,
    write_parquet_file,
    write_tables,
)
from tests.comparison import assert_tables_equal, to_sorted_rows, run_sql
from varve.errors import DestinationError
from varve.flights.registries import Registries
from varve.lake.versions import VersionedTable
from varve.queries import public_functions
from varve.sources.storage import Storage
from varve.sources.tables import stream_table
from varve.sql_files import load_sql
from varve.streaming import queries
from varve.streaming.flights import ContractStream, FactStream
from varve.streaming.quotes import MonthlyCandleStream, QuoteStream
from varve.streaming.tables import MAX_DIRS_PER_PARTITION, StreamLog, StreamTable

STREAMING_QUERIES = public_functions(queries)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_after_out_of_order_input_and_mid_batch_failure(
    spark, lake, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    source = "quote_lines" if "quotes" in name or "candles" in name else "flight_legs"
    rows = tables.pop(source)
    random.Random(5).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables)
    original_replace = StreamTable.replace

    def commit_then_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise InterruptedError("stopped on purpose")

    write_parquet_file(
        tmp_path / f"data/{source}.parquet/first.parquet", source, rows[::2]
    )
    STREAMING_QUERIES[name](spark, data_dir, lake)
    write_parquet_file(
        tmp_path / f"data/{source}.parquet/second.parquet", source, rows[1::2]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StreamTable, "replace", commit_then_fail)
        STREAMING_QUERIES[name](spark, data_dir, lake)

    assert_tables_equal(
        STREAMING_QUERIES[name](spark, data_dir, lake),
        run_sql(load_sql(name), data_dir),
    )
    if name == "stream_contract_counts":
        job = ContractStream(
            lake,
            stream_table(spark, data_dir, source),
            Registries.from_tables(spark, data_dir),
        )
        assert_tables_equal(
            job.quarantine.read(), run_sql(load_sql("flights_quarantine"), data_dir)
        )


def test_replayed_batch_is_skipped_but_lost_checkpoint_raises(spark, lake):
    df = spark.range(3)
    table_sink = StreamTable(lake, lake.path("whole"), df.schema)
    log_sink = StreamLog(lake, lake.path("log"), df.schema)
    for append in (partial(table_sink.append, parts=["all"]), log_sink.append):
        for batch_id in (0, 1, 1):
            append(batch_id, df)
        with pytest.raises(DestinationError, match="checkpoint"):
            append(0, df)
    assert table_sink.read().count() == log_sink.read().count() == 6


def test_directory_count_and_metadata_reads_stay_bounded_across_batches(
    spark, lake, monkeypatch
):
    sink = StreamTable(
        lake, lake.path("numbers"), spark.range(0).schema, F.col("id") % 2
    )
    accessed_paths = []
    read_text = Storage.read_text
    children = Storage.children
    monkeypatch.setattr(
        Storage,
        "read_text",
        lambda storage, path: accessed_paths.append(path) or read_text(storage, path),
    )
    monkeypatch.setattr(
        Storage,
        "children",
        lambda storage, path: accessed_paths.append(path) or children(storage, path),
    )
    for batch_id in range(50):
        accessed_paths.clear()
        sink.append(
            batch_id,
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            [str(batch_id % 2)],
        )
        assert batch_id < 2 or sum("_versions" in path for path in accessed_paths) == 1
        partitions = VersionedTable(spark, lake.path("numbers")).version().parts
        assert max(map(len, partitions.values())) <= MAX_DIRS_PER_PARTITION
    assert to_sorted_rows(sink.read()) == [(number,) for number in range(50)]


def test_late_arriving_quote_rewrites_only_its_month_partition(spark, lake):
    def process_batch(batch_id: int, loaded_at: datetime, *days: str) -> int:
        lines = make_quote_lines(
            2024, loaded_at, *(make_trade_record(day=day) for day in days)
        )
        job = QuoteStream(lake, table(spark, "quote_lines", lines))
        job.process(job.stream, batch_id)
        return (
            VersionedTable(spark, lake.path("streams", job.name, "quotes"))
            .version()
            .rows_written
        )

    assert (
        process_batch(
            0, FIRST_LOAD_TIME, "20240102", "20240103", "20240201", "20240301"
        )
        == 4
    )
    assert process_batch(1, SECOND_LOAD_TIME, "20240202") == 2


def test_late_arriving_leg_is_compared_only_with_its_day_partition(
    spark, lake, awkward_dir, monkeypatch
):
    def process_batch(batch_id: int, *days: int) -> FactStream:
        legs_df = table(
            spark,
            "flight_legs",
            [make_leg_row(f"2026-01-0{day} 10:00:00") for day in days],
        )
        job = FactStream(lake, legs_df, Registries.from_tables(spark, awkward_dir))
        job.process(job.stream, batch_id)
        return job

    def spy_read(*args):
        scanned_files.extend((df := original_read(*args)).inputFiles())
        return df

    scanned_files = []
    original_read = StreamTable.read
    process_batch(0, 5, 6, 7)
    monkeypatch.setattr(StreamTable, "read", spy_read)
    job = process_batch(1, 6, 8)
    assert scanned_files and all("2026-01-06" in file for file in scanned_files)
    assert job.fact.read().count() == 4


def test_running_stream_ingests_files_regardless_of_age(spark, lake, tmp_path):
    first_path, backdated_path = (
        tmp_path / f"{name}.parquet"
        for name in ("quote_lines.parquet/first", "backdated")
    )
    write_parquet_file(
        first_path,
        "quote_lines",
        make_quote_lines(2024, FIRST_LOAD_TIME, make_trade_record("AAAA3")),
    )
    write_parquet_file(
        backdated_path,
        "quote_lines",
        make_quote_lines(2024, SECOND_LOAD_TIME, make_trade_record("BBBB3")),
    )
    os.utime(backdated_path, (0, 0))
    job = QuoteStream(lake, stream_table(spark, str(tmp_path), "quote_lines"))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        os.link(backdated_path, first_path.with_name(backdated_path.name))
        # The first call may return after a trigger that listed the directory just before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(job.quotes(), "ticker") == [("AAAA3",), ("BBBB3",)]


def test_corrections_update_and_delete_monthly_candles_and_stale_records_are_ignored(
    spark, lake, tmp_path
):
    def ingest_file(file_name: str, lines: list[tuple]) -> MonthlyCandleStream:
        write_parquet_file(
            tmp_path / f"quote_lines.parquet/{file_name}.parquet", "quote_lines", lines
        )
        job = MonthlyCandleStream(
            lake, stream_table(spark, str(tmp_path), "quote_lines")
        )
        job.catch_up()
        return job

    original = [
        make_trade_record(day=day, prices=(100, 900, 100, 100))
        for day in ("20231229", "20240102", "20240201")
    ]
    assert to_sorted_rows(
        ingest_file(
            "a", make_quote_lines(2024, FIRST_LOAD_TIME, *original)
        ).candles.read(),
        "high",
    ) == [(9,), (9,), (9,)]

    corrections = [
        make_trade_record(day="20231229", prices=(0, 0, 0, 0)),
        make_trade_record(prices=(100, 200, 100, 100)),
        make_trade_record(volume="?"),
    ]
    ingest_file("b", make_quote_lines(2024, SECOND_LOAD_TIME, *corrections))
    job = ingest_file(
        "c", make_quote_lines(2024, FIRST_LOAD_TIME, *original[:2], suffix="_Z")
    )
    assert to_sorted_rows(job.candles.read(), "high") == [(2,), (9,)]
    assert to_sorted_rows(job.quarantine.read(), "_source_file", "line_no") == [
        ("ano=2024/COTAHIST_A2024.TXT", 3)
    ]
