"""Tests for question answering. All questions are synthetic."""

import pytest

from tests.comparison import to_sorted_rows, run_sql
from varve.flights import inputs
from varve.flights.filters import InFilter
from varve.flights.queries import STANDARD_QUESTIONS, flights_question_answering
from varve.flights.questions import answer_questions, select_first_tables
from varve.flights.vocabulary import Term
from varve.sql_files import load_sql, with_dependencies

HIGHEST, LOWEST = False, True
ENTITY_TERMS = {
    "qjx": Term("carrier", InFilter("icao_empresa", ("QJX",)), "qjx"),
    "evora": Term("place", InFilter("municipio", ("Évora",)), "evora"),
    "vila de janeiro": Term(
        "place", InFilter("municipio", ("Vila de Janeiro",)), "vila de janeiro"
    ),
}


@pytest.fixture(scope="module")
def answers(spark, sample_dir) -> list[dict]:
    questions = [
        *STANDARD_QUESTIONS,
        "What is the weather like?",
        "No Brasil, que rotas e aeroportos têm os piores atrasos na partida?",
        "How many flights from sbq0 were cancelled in January 2026?",
        "How much of the evening delay at SBQ0 is inherited from the morning?",
    ]
    return (
        flights_question_answering(spark, sample_dir, questions).toArrow().to_pylist()
    )


def test_series_answer_is_not_truncated(answers, sample_dir):
    by_hour = {
        row["label"]: row["value"]
        for row in answers
        if row["question_no"] == 3 and row["value"] is not None
    }
    expected = to_sorted_rows(
        run_sql(load_sql("delay_by_hour"), sample_dir), "hora", "atraso_medio_min"
    )
    assert by_hour == {str(hour): delay for hour, delay in expected}


def test_answers_first_grouping_and_reports_omitted_grouping(spark, awkward_dir):
    questions = [
        "Which airlines and routes have the most delays?",
        "How many flights of ZZ9 were cancelled?",
    ]
    answers = select_first_tables(
        answer_questions(inputs.load_wide(spark, awkward_dir), questions)
    ).toArrow()
    assert set(to_sorted_rows(answers, "grouping", "left_out")) == {
        ("carrier", "pct_atrasados by route"),
        ("all", None),
    }
    assert to_sorted_rows(answers, "question_no", "filters", "label", "value")[-1] == (
        2,
        "icao_empresa = ZZ9",
        None,
        0,
    )


def test_out_of_vocabulary_question_reports_unrecognized_terms(answers):
    (row,) = (row for row in answers if row["question_no"] == 7)
    assert (row["understood"], row["unclear"], row["value"]) == (
        False,
        "weather, like",
        None,
    )


def test_entity_names_are_resolved_from_data_and_applied_as_filters(
    answers, sample_dir
):
    expected_sql = with_dependencies("""
-- uses: flights_fact, evening_delay_inheritance
SELECT count(*), (SELECT slope FROM evening_delay_inheritance WHERE icao_origem = 'SBQ0')
FROM flights_fact WHERE icao_origem = 'SBQ0' AND voo_cancelado AND mes_referencia = DATE '2026-01-01'
""")
    values = {row["question_no"]: row["value"] for row in answers}
    assert (values[9], values[10]) == pytest.approx(
        *to_sorted_rows(run_sql(expected_sql, sample_dir))
    )
