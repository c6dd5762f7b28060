"""Validate queries that have no SQL equivalent against brute-force results or held-out flight legs."""

import itertools
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_leg_row, table
from tests.comparison import to_sorted_rows, run_sql
from varve.errors import ConvergenceError
from varve.flights import inputs, models, queries
from varve.flights.gold import build_rated_legs
from varve.flights.silver import parse_flights
from varve.operators import additive_model
from varve.operators.additive_model import additive_effects
from varve.operators.clustering import cluster
from varve.operators.frames import literal_frame
from varve.sql_files import with_dependencies

CUTOFF = datetime(2026, 5, 1)


def load_rated_legs(data_dir: str, columns: str) -> pd.DataFrame:
    sql = f"-- uses: flights_fact\nSELECT {columns} FROM flights_fact WHERE atraso_partida_min IS NOT NULL\n"
    return run_sql(with_dependencies(sql), data_dir).to_pandas()


def test_effects_match_closed_form_ridge_solution(spark, awkward_dir):
    effects = queries.delay_factor_model(spark, awkward_dir).collect()

    factor_exprs = (
        f"ifnull({name}::VARCHAR, 'None') AS {name}" for name in models.FACTOR_COLUMNS
    )
    legs = load_rated_legs(
        awkward_dir, f"{', '.join(factor_exprs)}, atraso_partida_min AS delay"
    )
    design_matrix = np.column_stack(
        [legs[row.factor] == str(row.factor_value) for row in effects]
    ).astype(float)
    normal_matrix = design_matrix.T @ design_matrix / len(legs) + 0.001 * np.eye(
        len(effects)
    )
    expected = np.linalg.solve(
        normal_matrix, design_matrix.T @ (legs.delay - legs.delay.mean()) / len(legs)
    )

    assert set(design_matrix.sum(axis=1)) == {len(models.FACTOR_COLUMNS)}
    assert [row.legs for row in effects] == list(design_matrix.sum(axis=0))
    assert [row.baseline_min for row in effects] == pytest.approx(
        [legs.delay.mean()] * len(effects)
    )
    assert [row.effect_min for row in effects] == pytest.approx(expected, abs=0.01)


def test_additive_effects_handles_high_cardinality_factor(spark):
    rng = np.random.default_rng(2)
    high_cardinality = rng.integers(1500, size=6000)
    low_cardinality = rng.integers(5, size=6000)
    targets = high_cardinality % 7 + 3 * low_cardinality + rng.normal(size=6000)
    df = literal_frame(
        spark,
        zip(high_cardinality, low_cardinality, targets),
        "many bigint, few bigint, target double",
    )
    effects = additive_effects(df, ["many", "few"], "target", 0.001).collect()

    design_matrix = (
        np.column_stack(
            [
                {"many": high_cardinality, "few": low_cardinality}[row.factor]
                == int(row.factor_value)
                for row in effects
            ]
        )
        * 1.0
    )
    normal_matrix = design_matrix.T @ design_matrix / 6000 + 0.001 * np.eye(
        len(effects)
    )
    expected = np.linalg.solve(
        normal_matrix, design_matrix.T @ (targets - targets.mean()) / 6000
    )
    assert len(effects) > 1400
    assert [row.effect for row in effects] == pytest.approx(expected, abs=0.01)


def test_unconverged_training_raises_and_saves_no_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(additive_model, "MAX_STEPS", 2)
    monkeypatch.setattr(models, "MAX_TRAINING_STEPS", 2)
    with pytest.raises(ConvergenceError):
        queries.delay_factor_model(spark, awkward_dir)
    with pytest.raises(ConvergenceError):
        models.train_lateness_model(
            inputs.legs(spark, awkward_dir), str(tmp_path / "model")
        )
    assert not (tmp_path / "model").exists()


def test_additive_effects_handles_constant_and_missing_targets(spark):
    df = literal_frame(
        spark, [("a", 3), (None, 3), ("b", None)], "factor_a string, target int"
    )
    assert to_sorted_rows(
        additive_effects(df, ["factor_a"], "target", 0.1), "baseline", "effect"
    ) == [(3, 0), (3, 0)]
    assert additive_effects(df.limit(0), ["factor_a"], "target", 0.1).count() == 0


def test_airport_cluster_inertia_is_close_to_best_kmeans_restart(spark, sample_dir):
    result = queries.airport_delay_clusters(spark, sample_dir).toArrow().to_pandas()
    result = result.set_index("icao_origem").sort_index()
    points = result[list(models.DAYPART_HOUR_RANGES)]

    legs = load_rated_legs(
        sample_dir,
        "icao_origem, hora_partida_prevista // 6 AS span, atraso_partida_min > 15 AS late",
    )
    late_by_daypart = (
        legs[(legs.span > 0) & (legs.icao_origem != "")]
        .groupby(["icao_origem", "span"])
        .late
    )
    profiles = (
        100
        * late_by_daypart.mean().unstack()[
            (late_by_daypart.size().unstack() >= 10).all(axis=1)
        ]
    )
    assert list(points.index) == list(profiles.index)
    assert points.to_numpy() == pytest.approx(profiles.to_numpy())

    def compute_kmeans_inertia(seed: int) -> float:
        values = points.to_numpy()
        centroids = np.random.default_rng(seed).choice(values, 3, replace=False)
        for _ in range(20):
            squared_distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [values[labels == label].mean(axis=0) for label in set(labels)]
            )
        return squared_distances.min(axis=1).sum()

    cluster_means = points.groupby(result.cluster_no).transform("mean")
    assert set(result.cluster_no) == {0, 1, 2}
    assert result.distance.to_numpy() == pytest.approx(
        np.linalg.norm(points - cluster_means, axis=1)
    )
    assert (result.distance**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(300))
    )


@pytest.mark.parametrize(
    "values", [[], [1, 1], [1, 2, 1], [1, 2, 9, 2], [1, 1, 1, 2, 50, 90]]
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values):
    assignments = to_sorted_rows(
        cluster(literal_frame(spark, zip(values), "x double"), ["x"], 3),
        "x",
        "cluster_no",
    )
    assert len(assignments) == len(values)
    assert len(set(assignments)) == len(set(values))
    assert {label for _, label in assignments} == set(range(min(3, len(set(values)))))


def test_lateness_model_auc_and_calibration_on_held_out_months(spark, sample_dir):
    predictions = queries.late_departure_model(spark, sample_dir).toArrow().to_pandas()
    legs = load_rated_legs(
        sample_dir, "partida_prevista, atraso_partida_min > 15 AS late"
    )
    held_out = legs[legs.partida_prevista >= CUTOFF]
    late_count = predictions.is_late.sum()
    on_time_count = (~predictions.is_late).sum()
    late_rank_sum = predictions.late_probability.rank()[predictions.is_late].sum()
    roc_auc = (late_rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * on_time_count
    )

    assert (len(predictions), late_count) == (len(held_out), held_out.late.sum())
    assert predictions.late_probability.between(0, 1).all()
    assert roc_auc >= 0.58
    assert predictions.late_probability.mean() == pytest.approx(
        predictions.is_late.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "history", [[], [0, 0, 0], [0, 30, 30]], ids=["no history", "never late", "mixed"]
)
def test_lateness_model_avoids_target_leakage_and_scores_unseen_carriers(
    spark, tmp_path, history
):
    train_rows = [
        make_leg_row(delays=(delay, 0), number=str(number))
        for number, delay in enumerate(history)
    ]
    outcomes = itertools.product(
        ["AAA", "NEW", None], [(0, "REALIZADO"), (90, "CANCELADO")]
    )
    test_rows = [
        make_leg_row(str(CUTOFF), (delay, 0), carrier=code, status=status)
        for code, (delay, status) in outcomes
    ]
    legs_df = build_rated_legs(
        parse_flights(table(spark, "flight_legs", train_rows + test_rows))
    )
    predictions_df = models.backtest_lateness(legs_df, CUTOFF, str(tmp_path / "model"))
    scores = to_sorted_rows(predictions_df, "icao_empresa", "late_probability")
    assert len(scores) == 6 and len(set(scores)) == 3
    assert all(0 < probability < 1 for _, probability in scores)


def test_distinct_estimates_are_within_five_percent(spark, sample_dir):
    exact_counts_sql = """
        SELECT _arquivo_origem, count(*) AS row_count, count(DISTINCT [icao_empresa, numero_voo]) AS flights,
               count(DISTINCT [icao_origem, icao_destino]) AS routes,
               count(DISTINCT [*COLUMNS(* EXCLUDE (_arquivo_origem, _ingerido_em))]) AS records
        FROM flight_legs GROUP BY ROLLUP (_arquivo_origem)
    """
    estimates = to_sorted_rows(queries.approx_distinct_profile(spark, sample_dir))
    for estimate, expected in zip(
        estimates, to_sorted_rows(run_sql(exact_counts_sql, sample_dir)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)
