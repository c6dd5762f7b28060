import hashlib
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import FIRST_LOAD_TIME, SECOND_LOAD_TIME, table
from tests.comparison import assert_tables_equal, to_sorted_rows
from varve.errors import MissingInputError
from varve.flights.bronze import Landing
from varve.sources.inferred_csv import read_csv_inferred
from varve.sources.manifest import fingerprint_files, fingerprint_lines
from varve.sources.parquet import read_dataset
from varve.sources.text_files import read_lines, read_whole_files


def test_line_numbers_are_preserved_across_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "700")
    files = {
        tmp_path / "a b+c%20.txt": [f'"{n}";\r' * (n % 4) for n in range(400)],
        tmp_path / "é[1].txt": ["only"],
    }
    for path, lines in files.items():
        path.write_bytes("\n".join(lines).encode())
    expected = [
        (f"file:{path}", line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert (
        to_sorted_rows(
            read_lines(spark, list(map(str, files))), "path", "line_no", "content"
        )
        == expected
    )


def test_whole_file_and_line_based_fingerprints_match(spark, tmp_path):
    path = tmp_path / "landed.csv"
    landed_at = datetime(2026, 3, 8, 2, 30)
    content = "".join(
        ["banner\r\n", "\n", *(f"é{number}\n" for number in range(3000))]
    ).encode()
    path.write_bytes(content)
    os.utime(path, (0, landed_at.replace(tzinfo=UTC).timestamp()))
    fingerprint_df = fingerprint_files(read_whole_files(spark, [str(path)]))
    assert to_sorted_rows(fingerprint_df) == [
        (
            "landed.csv",
            len(content),
            hashlib.sha256(content).hexdigest()[:16],
            landed_at,
        )
    ]
    lines_df = read_lines(spark, [str(path)]).withColumn(
        "file_name", F.lit("landed.csv")
    )
    assert_tables_equal(fingerprint_lines(lines_df.repartition(5)), fingerprint_df)


def test_landing_manifest_hashes_exact_bytes_without_whole_file_reads(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    bom = "\ufeff".encode()
    records = b"\xff;a\r\n" * 900
    contents = [
        b"",
        bom,
        b"\n",
        b"abc",
        bom + b"\n",
        bom + records,
        bom + records + b"end",
        records + bom,
    ]
    (tmp_path / "vra").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / f"vra/{index}.csv").write_bytes(content)
    manifest_df = Landing.from_folder(spark, str(tmp_path)).manifest()
    expected = [
        (f"{n}.csv", len(data), hashlib.sha256(data).hexdigest()[:16])
        for n, data in enumerate(contents)
    ]
    assert (
        to_sorted_rows(manifest_df, "file_name", "size_bytes", "sha256_16") == expected
    )
    assert not any(file.endswith(".csv") for file in manifest_df.inputFiles())


def test_file_landed_at_is_latest_line_timestamp(spark):
    lines_df = table(
        spark,
        "flight_csv_lines",
        [("f", 1, "a", SECOND_LOAD_TIME), ("f", 2000, "b", FIRST_LOAD_TIME)],
    )
    assert to_sorted_rows(fingerprint_lines(lines_df), "size_bytes", "landed_at") == [
        (4, SECOND_LOAD_TIME)
    ]


def test_merges_schemas_by_name_and_preserves_leading_zeros_in_partition_values(
    spark, tmp_path
):
    spark.sql("SELECT 'A' AS ticker, 5 AS volume").write.parquet(
        f"{tmp_path}/year=2023/market=010"
    )
    spark.sql("SELECT true AS extra, 'B' AS ticker").write.parquet(
        f"{tmp_path}/year=2024/market=020"
    )
    (tmp_path / "year=2024/market=020/notes.txt").write_text("not Parquet")
    df = read_dataset(spark, str(tmp_path), file_column="file")
    columns = ("ticker", "volume", "extra", "year", "market")
    assert to_sorted_rows(df, *columns) == [
        ("A", 5, None, 2023, "010"),
        ("B", None, True, 2024, "020"),
    ]
    assert all(f"year={row.year}" in row.file for row in df.collect())


def test_directory_without_parquet_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_dataset(spark, str(tmp_path))


def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    records = ["1,1,1,2024-01-02T03:04:05,2024-01-02T03:04:05+02:00,1,"] * 500
    last_record = '+2,9223372036854775808,NaN,2024-01-03,,"a,""b""\nc",""'
    (tmp_path / "data.csv").write_text(
        "\n".join(["id,big,ratio,day,zoned,free.text,none", *records, last_record])
    )
    csv = read_csv_inferred(spark, str(tmp_path / "data.csv"), view="inferred")
    assert to_sorted_rows(csv.profile, "column_no", "kind", "row_count", "missing") == [
        (1, "integer", 501, 0),
        (2, "float", 501, 0),
        (3, "float", 501, 0),
        (4, "timestamp", 501, 0),
        (5, "timestamp", 501, 1),
        (6, "text", 501, 0),
        (7, "text", 501, 501),
    ]
    assert spark.sql("SELECT day, `free.text` FROM inferred WHERE id = 2").first() == (
        datetime(2024, 1, 3),
        'a,"b"\nc',
    )
    assert to_sorted_rows(csv.rows.agg(F.max("zoned"))) == [
        (datetime(2024, 1, 2, 1, 4, 5, tzinfo=UTC),)
    ]
