from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.builders import (
    AIRPORT_HEADER,
    CARRIER_HEADER,
    FLIGHT_HEADER,
    csv_record,
    make_flight_csv_lines,
    make_leg_row,
    make_registry_file_row,
    table,
)
from tests.comparison import assert_tables_equal, to_sorted_rows
from varve.errors import DataQualityError
from varve.flights import tables
from varve.flights.bronze import AIRPORT_FILE, Landing, replace_landed_months
from varve.flights.gold import build_rated_legs
from varve.flights.measures import VolumeThreshold, compute_delay_metrics
from varve.flights.silver import parse_flights
from varve.governance import lineage, quality_log
from varve.governance.documentation import audit_tables
from varve.lake.discovery import register_datasets
from varve.lake.lake import Lake
from varve.lake.runs import Run
from varve.operators.frames import literal_frame
from varve.plans import flight_updates, flights

RUN = Run("test-run", datetime(2026, 2, 1))


@pytest.fixture(scope="module")
def landing(spark) -> Landing:
    legs = [
        make_leg_row(delays=(20, 5)),
        make_leg_row(delays=(20, 5), reason="Chuva"),
        make_leg_row(route=("SBAA", "KXYZ"), codes=("1", "I")),
    ]
    registries = [
        make_registry_file_row(
            "aerodromos.csv",
            AIRPORT_HEADER,
            "SBAA;;Plácido;Açu",
            "SBBB;;Beta;Vila",
            encoding="latin-1",
        ),
        make_registry_file_row(
            "empresas_nacionais.csv", CARRIER_HEADER, '"AAA";;"Asa"'
        ),
        make_registry_file_row("empresas_estrangeiras.csv", CARRIER_HEADER),
    ]
    lines = make_flight_csv_lines("VRA_20261.csv", *map(csv_record, legs))
    return Landing(
        table(spark, "flight_csv_lines", lines),
        table(spark, "registry_files", registries),
    )


@pytest.fixture(scope="module")
def loaded(spark, landing) -> Lake:
    """Return a lake after a run interrupted just before loading the wide table, followed by a successful rerun."""

    def interrupt_run(*_, **__):
        raise InterruptedError

    lake = Lake.scratch(spark)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(flights, "load_wide", interrupt_run)
        flights.run_all(lake, landing, Run("stopped-run", datetime(2026, 1, 31)))
    flights.run_all(lake, landing, RUN)
    return lake


def test_rerun_creates_no_duplicates_and_keeps_quarantined_legs(loaded):
    assert to_sorted_rows(
        loaded.read(tables.WIDE),
        "nome_companhia",
        "rota_municipios",
        "descricao_di",
        "_processado_em",
    ) == [
        ("Asa", "Açu - KXYZ", "Codigo nao catalogado (1)", RUN.started_at),
        ("Asa", "Açu - Vila", "Etapa Regular", RUN.started_at),
    ]
    assert (
        to_sorted_rows(loaded.read(tables.SILVER_FLIGHTS), "_transformado_em")
        == [(RUN.started_at,)] * 3
    )
    quarantined_rows = to_sorted_rows(
        loaded.read(tables.QUARANTINE),
        "icao_destino",
        "motivos_quarentena",
        "_quarentenado_em",
    )
    assert quarantined_rows == [
        ("KXYZ", "aeroporto_destino_no_cadastro_anac", RUN.started_at)
    ]


def test_batch_without_valid_records_leaves_all_layers_unchanged(
    spark, loaded, landing
):
    def get_table_versions() -> list[list[int]]:
        table_specs = (
            *tables.BRONZE_TABLES,
            *tables.SILVER_TABLES,
            *tables.GOLD_TABLES,
        )
        return [loaded.table(spec).numbers() for spec in table_specs]

    invalid_lines = make_flight_csv_lines(
        "VRA_20261.csv",
        csv_record(make_leg_row()),
        header=FLIGHT_HEADER.replace("Número", "Numero"),
    )
    versions_before = get_table_versions()
    lines_df = table(
        spark,
        "flight_csv_lines",
        invalid_lines + make_flight_csv_lines("VRA_20262.csv"),
    )
    with pytest.raises(DataQualityError):
        flights.run_all(loaded, replace(landing, lines=lines_df), RUN)
    with pytest.raises(DataQualityError):
        flights.load_bronze_flights(loaded, lines_df)
    assert get_table_versions() == versions_before


def test_month_filter_prunes_wide_table_partitions(spark, loaded, capsys):
    register_datasets(loaded)
    for wide_df in (loaded.read(tables.WIDE), spark.table("gold.obt_voos")):
        january_df = wide_df.filter("mes_referencia = DATE '2026-01-01'")
        january_df.explain()
        assert "PartitionFilters: [isnotnull(mes_referencia" in capsys.readouterr().out
        assert january_df.count() == 2


def test_all_tables_and_columns_are_documented(spark, loaded):
    names = [(dataset.layer, dataset.name) for dataset in register_datasets(loaded)]
    assert len(names) == 13
    audit_rows = to_sorted_rows(
        audit_tables(spark, names), "layer", "table_name", "undocumented_columns"
    )
    assert set(audit_rows) == {(*name, 0) for name in names}
    assert all(spark.catalog.getTable(".".join(name)).description for name in names)


def test_governance_queries_read_run_logs(loaded):
    results = to_sorted_rows(
        quality_log.get_latest_results(loaded.read_log("quality_events"))
    )
    assert len(results) == 9
    assert results[0] == (
        "aeroporto_destino_no_cadastro_anac",
        "silver.vra",
        2,
        1,
        33.33,
    )

    events_df = loaded.read_log("lineage_events")
    assert ("aviacao.gold.obt_voos", "aviacao.bronze.vra", 3) in to_sorted_rows(
        lineage.trace_gold_provenance(events_df)
    )
    assert (lineage.FILE_SOURCE, "aviacao.bronze.vra") in to_sorted_rows(
        lineage.get_recent_edges(events_df, "aviacao")
    )
    assert (
        lineage.get_recent_edges(events_df, "aviacao", as_of=date(2026, 2, 9)).count()
        == 0
    )


def test_reconciliation_reports_row_count_mismatch(loaded, caplog):
    bronze = flights.BronzeTables(*map(loaded.read, tables.BRONZE_TABLES))
    reconciliation_df = flights.reconcile_layers(
        loaded, replace(bronze, flights=bronze.flights.union(bronze.flights))
    )
    assert to_sorted_rows(reconciliation_df.filter("difference != 0")) == [
        ("vra", 6, 3, 3)
    ]
    assert "vra has 3 rows where 6 are expected" in caplog.text


def test_rejected_flight_file_is_logged_with_all_missing_columns(spark, caplog):
    header = FLIGHT_HEADER.replace("Número", "Numero").replace(
        "Situação Voo", "SITUAÇÃO VOO"
    )
    lines_df = table(
        spark,
        "flight_csv_lines",
        make_flight_csv_lines(
            "VRA_20266.csv", csv_record(make_leg_row()), header=header
        ),
    )
    assert flights.filter_valid_flight_files(lines_df).count() == 0
    assert (
        "VRA_20266.csv is not loaded: its header lacks Número Voo | Situação Voo"
        in caplog.text
    )


def test_record_with_malformed_quoting_yields_one_row(spark):
    lines_df = table(
        spark,
        "flight_csv_lines",
        make_flight_csv_lines(
            "VRA_20266.csv", '"AAA;"1"x;"', csv_record(make_leg_row())
        ),
    )
    assert flights.filter_valid_flight_files(lines_df).count() == 2


def test_missing_or_rejected_registry_is_logged_and_preserves_existing_snapshot(
    spark, lake, landing, caplog
):
    def load_airports(files_df) -> int:
        return flights.load_bronze_registry(
            lake, tables.BRONZE_AIRPORTS, AIRPORT_FILE, files_df
        ).count()

    invalid_file = make_registry_file_row(
        "aerodromos.csv",
        AIRPORT_HEADER.replace("CIAD", "ciad"),
        "SBAA",
        encoding="latin-1",
    )
    assert load_airports(table(spark, "registry_files", [])) == 0
    assert not lake.table(tables.BRONZE_AIRPORTS).numbers()
    assert (
        load_airports(landing.registries),
        load_airports(table(spark, "registry_files", [invalid_file])),
    ) == (2, 0)
    assert lake.read(tables.BRONZE_AIRPORTS).count() == 2
    assert "it has not landed" in caplog.text and "its header lacks CIAD" in caplog.text


def test_month_merge_is_idempotent_and_preserves_other_partitions(spark, lake):
    files = ("VRA_20261.csv", "VRA_202611.csv", "extra.csv")
    existing_df = table(
        spark, "flight_legs", [make_leg_row(number="old", file=name) for name in files]
    )
    incoming_lines = [
        line
        for name in ("VRA_20261_1.csv", "extra.csv")
        for line in make_flight_csv_lines(name, '"AAA";"new"')
    ]
    lines_df = table(spark, "flight_csv_lines", incoming_lines)
    unaffected_files = {
        path
        for path in flights.store_bronze_flights(lake, existing_df).inputFiles()
        if "=20261/" not in path
    }

    for _ in range(2):
        merged_df = flight_updates.merge_landed_months(lake, lines_df)
        assert to_sorted_rows(merged_df, "_arquivo_origem", "numero_voo") == [
            ("VRA_202611.csv", "old"),
            ("VRA_20261_1.csv", "new"),
            ("extra.csv", "new"),
            ("extra.csv", "old"),
        ]
    assert unaffected_files < set(merged_df.inputFiles())
    assert_tables_equal(
        replace_landed_months(existing_df, flights.filter_valid_flight_files(lines_df)),
        merged_df,
    )
    assert_tables_equal(spark.table("bronze.vra"), merged_df)
    assert_tables_equal(lake.table(tables.BRONZE_FLIGHTS).read(0), existing_df)

    lake.publish(tables.BRONZE_FLIGHTS, existing_df)
    assert_tables_equal(flight_updates.merge_landed_months(lake, lines_df), merged_df)


def test_airport_snapshot_merge_is_idempotent(spark, lake):
    existing_df = literal_frame(
        spark, [("SBAA", "Old"), ("SBBB", "Gone")], "icao string, nome string"
    )
    snapshot_df = literal_frame(
        spark, [("SBAA", None), ("SBCC", "New")], "icao string, nome string"
    )
    legs_df = table(
        spark, "flight_legs", [make_leg_row(), make_leg_row(route=("SBAA", "SBAA"))]
    )
    changes_df = flight_updates.merge_airports(lake, existing_df, snapshot_df, legs_df)
    assert to_sorted_rows(changes_df, "action", "flight_rows") == [
        ("inserted", 0),
        ("retired", 1),
        ("updated", 2),
    ]
    first_merge_df = lake.read(tables.MERGED_AIRPORTS)
    flight_updates.merge_airports(lake, first_merge_df, snapshot_df, legs_df)
    assert_tables_equal(lake.read(tables.MERGED_AIRPORTS), first_merge_df)


def test_on_time_and_valid_delay_range_boundaries(spark):
    delays = [
        (-121, 0),
        (-120, 0),
        (15.99, 0),
        (16, 0),
        (1440, 0),
        (0, 1441),
        (None, 16),
    ]
    bronze_df = table(
        spark,
        "flight_legs",
        [
            make_leg_row(delays=pair, number=str(index))
            for index, pair in enumerate(delays)
        ],
    )
    columns = (
        "numero_voo",
        "atraso_partida_min",
        "partida_pontual",
        "chegada_pontual",
        "atraso_fora_de_faixa",
    )
    assert to_sorted_rows(build_rated_legs(parse_flights(bronze_df)), *columns) == [
        ("0", None, None, None, True),
        ("1", -120, True, True, False),
        ("2", 15, True, True, False),
        ("3", 16, False, True, False),
        ("4", 1440, False, True, False),
        ("5", None, None, None, True),
        ("6", None, None, False, False),
    ]


def test_cancelled_legs_count_as_flights_but_not_as_delayed_or_on_time(spark):
    cancelled_rows = [
        make_leg_row(delays=(None, None), status="CANCELADO", carrier=code)
        for code in ("AAA", "BBB")
    ]
    legs_df = build_rated_legs(
        parse_flights(
            table(
                spark,
                "flight_legs",
                [
                    make_leg_row(delays=(-5, 0)),
                    make_leg_row(delays=(20, 0)),
                    *cancelled_rows,
                ],
            )
        )
    )
    expected = [("AAA", 3, 33.33, 7.5, 50, 50), ("BBB", 1, 100, None, None, None)]
    assert to_sorted_rows(compute_delay_metrics(legs_df, ["icao_empresa"])) == expected
    assert (
        to_sorted_rows(compute_delay_metrics(legs_df, ["icao_empresa"], min_flights=3))
        == expected[:1]
    )


def test_volume_threshold_scales_with_row_count():
    threshold = VolumeThreshold(5000, one_in=200)
    assert [threshold.minimum(leg_count) for leg_count in (0, 200, 201, 10**9)] == [
        0,
        1,
        2,
        5000,
    ]
