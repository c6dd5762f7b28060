import pytest

from tests.builders import make_leg_row, table
from tests.comparison import to_sorted_rows
from varve.flights.gold import build_rated_legs
from varve.flights.propagation import (
    summarize_root_delays,
    match_inbound_legs,
    regress_evening_delay,
)
from varve.flights.silver import parse_flights

INBOUND = ("SBAA", "SBBB")
ONWARD = ("SBBB", "SBCC")


def make_rated_legs(spark, rows: list[tuple]):
    return build_rated_legs(parse_flights(table(spark, "flight_legs", rows)))


def test_match_inbound_legs_selects_latest_eligible_arrival(spark):
    # Each flight number maps to its candidate inbound legs, as (departure, duration in minutes, arrival delay),
    # and the arrival delay of the expected match. The onward leg always departs at 01:00 on 6 January.
    cases = {
        "no stop at all": ([("06 00:00", 60, 1)], 1),
        "three hours, over midnight": ([("05 21:00", 60, 2)], 2),
        "a minute too long": ([("05 20:59", 60, 3)], None),
        "due after the departure": ([("06 00:01", 60, 4)], None),
        "the latest due, then the most delayed": (
            [("05 22:00", 60, 9), ("05 23:00", 60, 5), ("05 23:30", 30, 4)],
            5,
        ),
        "due earlier but leaving no earlier": (
            [("06 01:00", -30, 9), ("05 22:00", 60, 6)],
            6,
        ),
    }
    rows = [
        make_leg_row("2026-01-06 01:00:00", route=ONWARD, number=name) for name in cases
    ]
    for name, (candidates, _) in cases.items():
        rows += [
            make_leg_row(
                f"2026-01-{departure}:00", (0, delay), INBOUND, minutes, number=name
            )
            for departure, minutes, delay in candidates
        ]
    onward_df = match_inbound_legs(make_rated_legs(spark, rows)).filter(
        "icao_origem = 'SBBB'"
    )
    inbound_delays = dict(
        to_sorted_rows(onward_df.select("numero_voo", "inbound.atraso_chegada_min"))
    )
    assert inbound_delays == {name: delay for name, (_, delay) in cases.items()}


def test_delay_propagates_through_late_legs_and_stops_at_on_time_arrival(spark):
    delays = [(20, 20), (30, 16), (40, 15), (50, 50), (15, 50), (60, 0)]
    rows = [
        make_leg_row(
            f"2026-01-05 1{stop}:00:00", leg_delays, (f"S{stop}", f"S{stop + 1}")
        )
        for stop, leg_delays in enumerate(delays)
    ]
    assert to_sorted_rows(summarize_root_delays(make_rated_legs(spark, rows))) == [
        ("S0", 1, 2, 70, 2),
        ("S3", 1, 0, 0, 0),
        ("S5", 1, 0, 0, 0),
    ]


def test_slope_and_correlation_handle_zero_variance(spark):
    patterns = {
        "LINE": lambda day: (day, 2 * day + 1),
        "CALM": lambda day: (3, day),
        "FLAT": lambda day: (day, 7),
    }
    rows = [
        make_leg_row(f"2026-01-{day:02d} {hour}:00:00", (delay, 0), (origin, "SBBB"))
        for origin, get_delays in patterns.items()
        for day in range(1, 11)
        for hour, delay in zip(("05", "23"), get_delays(day))
    ]
    constant_morning, constant_evening, linear = to_sorted_rows(
        regress_evening_delay(make_rated_legs(spark, rows)),
        "icao_origem",
        "slope",
        "correlation",
    )
    assert (constant_morning, constant_evening) == (
        ("CALM", None, None),
        ("FLAT", pytest.approx(0), None),
    )
    assert linear == ("LINE", pytest.approx(2), pytest.approx(1))
    assert regress_evening_delay(make_rated_legs(spark, rows), min_days=11).count() == 0
