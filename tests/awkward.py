"""Edge-case input tables. All data is synthetic, and much of it is intentionally malformed."""

import json
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    AIRPORT_HEADER,
    CARRIER_HEADER,
    FIRST_LOAD_TIME,
    FLIGHT_HEADER,
    SECOND_LOAD_TIME,
    make_airport_row,
    make_carrier_row,
    csv_record,
    make_flight_csv_lines,
    make_leg_row,
    make_quote_lines,
    make_registry_file_row,
    make_trade_record,
)

EDGE_CASE_TICKERS = [
    "ZEFA3",
    "ZEFA4",
    " ZEFA3",
    "zefa3",
    "Q 11",
    "XKÉ3",
    'Q"\\/%41',
    "0123",
    "ZE*[1]",
    "Q\t1",
    "A" * 12,
    "",
]
EDGE_CASE_AIRPORT_CODES = [
    "SBAA",
    "SBAA",
    "SBBB",
    "SDCC",
    "SWDD",
    "SBEE",
    "KXYZ",
    "sbaa",
    " SBAA",
    "S",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "null",
        "NULL",
        "2026",
        "2026-01-05",
        "2026-01-05 10:00",
        "2026-01-05T10:00:00",
        "2026-1-5 10:00:00",
    ),
    *(
        "2026-01-05 10:00:00\n",
        " 2026-01-05 10:00:00",
        "2026-01-05 10:00:00Z",
        "2026-01-05 10:00:00.",
    ),
    *(
        "2026-01-05 24:00:00",
        "2026-01-05 10:00:60",
        "2026-02-29 10:00:00",
        "2026-01-05 10:00:00.1234567890",
    ),
    *(
        "2026-01-05 10:15:59.999999999",
        "2026-01-05 09:59:00.5",
        "2026-03-08 02:30:00",
        "2025-11-02 01:30:00",
    ),
    *(
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "5500-01-01 00:00:00",
    ),
    "9999-12-31 23:59:59",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    lines = _generate_quote_lines(rng)
    legs = _generate_flight_legs(rng)
    manifest_entries = {line[:2] for line in lines if "_R1" not in line[0]}
    return {
        "quote_lines": lines,
        "quote_files": [
            *sorted(manifest_entries),
            ("COTAHIST_A2014.TXT", FIRST_LOAD_TIME),
            ("COTAHIST_A2022.TXT", SECOND_LOAD_TIME),
        ],
        "flight_legs": legs,
        "flight_csv_lines": _generate_flight_csv_lines(rng, legs),
        "airports": [
            *(
                make_airport_row("SBAA", name, city)
                for name, city in (("Zeta", "A"), ("Ábaco", "B"), ("Zeta", None))
            ),
            *(
                make_airport_row("SBBB", None, "Sem Nome"),
                make_airport_row("SBBB", "Beta"),
            ),
            *(make_airport_row(code, "Par") for code in ("SDCC", "SWDD")),
            *(make_airport_row(code, altitude=None) for code in (None, "", " ")),
            *(
                make_airport_row("SJZZ", altitude=text)
                for text in (" -2,5e2 ", ",5", "5,", "1.204,0", "NaN", "1d", "\t1", "")
            ),
        ],
        "carriers_national": [
            *(
                make_carrier_row("AAA", "Alfa", "INATIVA"),
                make_carrier_row("AAA", "Zulu"),
            ),
            *(make_carrier_row("BBB", None), make_carrier_row("")),
        ],
        "carriers_foreign": [
            make_carrier_row("AAA", "Zulu"),
            make_carrier_row("CCC", "Zulu", None),
            make_carrier_row("CCC", "Ébano", "ativa"),
        ],
        "operation_codes": [
            ("codigo_di", "0", "Regular"),
            ("codigo_tipo_linha", "N", "Mista"),
            ("icao_empresa", "DDD", "?"),
        ],
        "registry_files": _generate_registry_files(),
        "quality_events": _generate_quality_events(),
        "lineage_events": _generate_lineage_events(rng),
        "catalog_columns": [
            (
                "lake",
                schema,
                "table",
                f"column_{index}",
                index,
                "INT",
                rng.choice([None, "", " ", "Text"]),
            )
            for schema in ("silver", "gold", "Gold", "bronze")
            for index in range(16)
        ],
    }


def _generate_quote_lines(rng: random.Random) -> list[tuple]:
    days = [
        "20231229",
        "20240102",
        "20240131",
        "20240229",
        "20241230",
        "20250102",
        "20250103",
        "00010101",
        "15821010",
    ]
    prices = [
        (10, 12, 9, 11),
        (11, 12, 9, 11),
        (12, 13, 8, 9),
        (10, 8, 9, 11),
        (0, 0, 0, 0),
        (8, 12, 9, 13),
    ]
    prices += [("+10 ", " 12", "9    ", 9), (-5, 12, -9, 11), (10**13 - 1,) * 4]

    def generate_trades(count: int, volumes=(0, 1, 50, -50, 10**18 - 1)) -> list[str]:
        choices = (
            EDGE_CASE_TICKERS,
            days,
            ["010", "010", "010", "020", "   "],
            prices,
            volumes,
        )
        return [
            make_trade_record(*map(rng.choice, choices)) + rng.choice(["", "\r"])
            for _ in range(count)
        ]

    header = "00".ljust(245)
    same_second_load_time = SECOND_LOAD_TIME + timedelta(microseconds=1)
    malformed = [
        make_trade_record(day=day)
        for day in ("00000101", "20230229", "2023 102", "２０２３0102")
    ]
    malformed += [
        make_trade_record(prices=(text, 12, 9, 11))
        for text in ("", "1\t", "1 0", "1.0", "+", "1e1", "--1")
    ]
    return [
        *make_quote_lines(2016, FIRST_LOAD_TIME, header, "99".ljust(245)),
        *make_quote_lines(2017, FIRST_LOAD_TIME, *generate_trades(20)),
        *make_quote_lines(
            2017, SECOND_LOAD_TIME, make_trade_record(), make_trade_record(volume="")
        ),
        *make_quote_lines(
            2019,
            FIRST_LOAD_TIME,
            make_trade_record() + "\r",
            make_trade_record(market="020", prices=(0, 0, 0, 0)),
            make_trade_record(),
            header,
        ),
        *make_quote_lines(
            2020,
            FIRST_LOAD_TIME,
            *malformed,
            "01",
            "",
            "\r",
            "\r\r",
            " " * 245,
            make_trade_record()[:171] + "7",
            *generate_trades(5),
        ),
        *make_quote_lines(2021, FIRST_LOAD_TIME, *generate_trades(30)),
        *make_quote_lines(2021, SECOND_LOAD_TIME, header),
        *make_quote_lines(
            2022,
            FIRST_LOAD_TIME,
            make_trade_record(),
            make_trade_record("LAST3", "99991231"),
        ),
        *make_quote_lines(
            2023,
            FIRST_LOAD_TIME,
            make_trade_record(),
            make_trade_record(),
            make_trade_record("ZE3"),
        ),
        *make_quote_lines(
            2023,
            SECOND_LOAD_TIME,
            make_trade_record("ZE3") + "\r",
            make_trade_record(),
            make_trade_record(),
        ),
        *make_quote_lines(2024, FIRST_LOAD_TIME, *generate_trades(200)),
        *make_quote_lines(2024, SECOND_LOAD_TIME, *generate_trades(200), malformed[0]),
        *make_quote_lines(2024, same_second_load_time, *generate_trades(200)),
        *make_quote_lines(
            2024, same_second_load_time, *generate_trades(40), suffix="_R1"
        ),
        *make_quote_lines(2025, FIRST_LOAD_TIME, *generate_trades(150)),
        (
            "ano=2025/cotahist_a2025.TXT",
            SECOND_LOAD_TIME,
            1,
            make_trade_record("NOYEAR3"),
        ),
        (
            "COTAHIST_A20/COTAHIST_A20255.TXT",
            FIRST_LOAD_TIME,
            1,
            make_trade_record("LONG3"),
        ),
    ]


def _generate_flight_legs(rng: random.Random) -> list[tuple]:
    delays = [None, -121, -120, -0.5, 0, 5, 15, 15.99, 16, 20, 30, 31, 45, 1440, 1441]

    def generate_leg() -> tuple:
        departure = datetime(2026, 4, 22) + timedelta(
            days=rng.randrange(14), minutes=30 * rng.randrange(48)
        )
        return make_leg_row(
            str(departure),
            (rng.choice(delays), rng.choice(delays)),
            (rng.choice(EDGE_CASE_AIRPORT_CODES), rng.choice(EDGE_CASE_AIRPORT_CODES)),
            minutes=rng.choice([-240, -30, 0, 29, 30, 60, 600]),
            carrier=rng.choice(["AAA"] * 8 + ["BBB", "CCC", "DDD", "", None]),
            number=rng.choice(["1"] * 6 + ["01", "", None]),
            codes=(
                rng.choice(["0", "1", "", None]),
                rng.choice(["N", "N", "C", "I", "G", "n", None]),
            ),
            status=rng.choice(["REALIZADO"] * 5 + ["CANCELADO", "realizado", None]),
            reason=rng.choice(["N/A", "n/a", 'Chuva; "forte"', "", None]),
            file=rng.choice(
                [
                    "VRA_20261.csv",
                    "VRA_202611.csv",
                    "VRA_020261.csv",
                    "VRA_20262.csv",
                    "extra.csv",
                ]
            ),
        )

    legs = [generate_leg() for _ in range(2500)]
    for position in range(6, 10):
        legs += [
            (*make_leg_row()[:position], text, *make_leg_row()[position + 1 :])
            for text in EDGE_CASE_TIMESTAMPS
        ]
    # Each delay fits in an int, but their difference overflows.
    legs.append(
        (
            *make_leg_row()[:6],
            EDGE_CASE_TIMESTAMPS[-4],
            "4000-01-01 00:00:00",
            "4000-01-01 00:00:00",
            EDGE_CASE_TIMESTAMPS[-4],
            *make_leg_row()[10:],
        )
    )
    # One flight whose delay propagates across 40 legs and several days, via airports that no other flight serves.
    stops = ["SBAA", *(f"SN{index:02d}" for index in range(40))]
    for index, route in enumerate(zip(stops, stops[1:])):
        legs.append(
            make_leg_row(
                str(datetime(2026, 1, 1, 21) + timedelta(hours=4 * index)),
                (20, 25),
                route,
                number="99",
            )
        )
    legs.append(make_leg_row(route=("SIXA", "SIXB")))
    return (
        legs
        + legs[:50]
        + [
            (*row[:11], "Outro", "VRA_20263.csv", SECOND_LOAD_TIME)
            for row in legs[25:75]
        ]
    )


def _generate_flight_csv_lines(rng: random.Random, legs: list[tuple]) -> list[tuple]:
    def sample_records(count: int) -> list[str]:
        return [
            csv_record(row) + rng.choice(["", "\r"]) for row in rng.sample(legs, count)
        ]

    edge_case_lines = ["", "\r", " ", ";", ';"1"', '"";;""""', 'A"A; 1 ;"a;""b"";c"']
    edge_case_lines += [";" * 30_000 + "x", ";" * 11 + '"' + '""x' * 20_000 + '"']
    reordered_header = ";".join(
        ["Extra", *reversed(FLIGHT_HEADER.split(";")), '"Número Voo"']
    )
    return [
        *make_flight_csv_lines(
            "VRA_20261_1.csv",
            *sample_records(300),
            *edge_case_lines,
            header=FLIGHT_HEADER + "\r",
        ),
        *make_flight_csv_lines(
            "VRA_20261_2.csv", ";".join("abcdefghijklmn"), header=reordered_header
        ),
        *make_flight_csv_lines(
            "VRA_20262_1.csv",
            *sample_records(5),
            header=FLIGHT_HEADER.replace("Número Voo", "Número Voo "),
        ),
        *make_flight_csv_lines("VRA_20263_1.csv"),
        *make_flight_csv_lines("VRA_20264_1.csv", *sample_records(5), header=""),
        *make_flight_csv_lines("extra.csv", *sample_records(5)),
        *(
            line
            for line in make_flight_csv_lines("VRA_20265_1.csv", *sample_records(1200))
            if line[1] != 2
        ),
    ]


def _generate_registry_files() -> list[tuple]:
    airports = ['SBAA;1;Zeta;;Estado;;;09°52\'06"S;"45°;1,5;Ok', "SBBB;2;Plácido", ""]
    airports += ["SDCC;;Par;Vila;Estado", "SBEE;;Novo", ";3"]
    carriers = [
        '"AAA";;"Asa ""Azul""; SA";;;;"ATIVA";extra',
        '"";"X1"',
        " BBB ;;Ébano",
        "",
    ]
    return [
        make_registry_file_row(
            "aerodromos.csv",
            AIRPORT_HEADER,
            *airports,
            encoding="latin-1",
            ending="\r\n",
        ),
        make_registry_file_row(
            "empresas_nacionais.csv", CARRIER_HEADER, *carriers, encoding="utf-8-sig"
        ),
        make_registry_file_row(
            "empresas_estrangeiras.csv", CARRIER_HEADER.lower(), *carriers
        ),
        ("vazio.csv", FIRST_LOAD_TIME, b""),
    ]


def _generate_quality_events() -> list[tuple]:
    def make_payload(*expectations: object) -> str:
        return json.dumps(
            {"flow_progress": {"data_quality": {"expectations": list(expectations)}}}
        )

    def make_expectation(passed: int, failed: int, name: str = "régra") -> dict:
        return {
            "name": name,
            "dataset": "voos",
            "passed_records": passed,
            "failed_records": failed,
        }

    valid_json = make_payload(make_expectation(19_799, 201))
    payloads = [
        valid_json,
        valid_json + " \n",
        valid_json[:-1],
        valid_json[:-3],
        valid_json + "}",
        valid_json + " junk",
    ]
    payloads += [
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
        None,
        "",
        "null",
        make_payload(),
    ]
    payloads += [
        make_payload(
            None,
            {},
            {"name": "solo", "failed_records": 3},
            make_expectation(0, 0, "zero"),
        )
    ]
    payloads += [
        make_payload(make_expectation(2**62, 2**62, "huge")),
        '{"flow_progress": {"data_quality": {"expectations": {}}}}',
    ]
    event_time = datetime(2026, 3, 31, 23, 59)
    origins = [{"update_id": "late"}, {"update_id": "early"}, {"update_id": None}, None]
    events = [
        (origin, event_time - timedelta(days=20 * index), "flow_progress", payload)
        for index, origin in enumerate(origins)
        for payload in payloads
    ]
    events += [
        (origins[1], event_time, "update_progress", None),
        (origins[0], event_time, "FLOW_PROGRESS", valid_json),
    ]
    return [(event_id, *event) for event_id, event in enumerate(events)]


def _generate_lineage_events(rng: random.Random) -> list[tuple]:
    layers = [
        "aviacao.gold",
        "aviacao.silver",
        "aviacao_dev.gold",
        "Aviacao.Gold",
        "gold",
    ]
    names = [f"{rng.choice(layers)}.t{index}" for index in range(150)] + [
        "aviacao.gold",
        "solo",
    ]
    chain = [f"aviacao.gold.step{index}" for index in range(14)]
    edges = [
        (rng.choice([*names, *[None, ""] * 20]), rng.choice([*names, None, ""]))
        for _ in range(260)
    ]
    edges += [(None, chain[0]), *zip(chain, chain[1:]), (chain[-1], chain[5])]
    edges += [("loop", "loop"), (None, "lake.gold.alone")]
    users = [None, "", "USER_DESCONHECIDO", "USER_1"]
    return [
        (*edge, date(2026, 8, rng.randrange(22, 32)), "JOB", rng.choice(users))
        for edge in edges + edges[:20]
    ]
