"""Statistical models of departure delay: quantiles, factor effects, clustering and prediction."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.errors import ConvergenceError
from varve.flights.gold import LEG_KEY
from varve.functions.text import all_of, is_non_empty
from varve.functions.times import timestamp_ntz_literal
from varve.operators.additive_model import additive_effects
from varve.operators.clustering import cluster
from varve.operators.frames import literal_frame
from varve.scratch import checkpoint

# Model features. All of them are known when the leg is scheduled.
FACTOR_COLUMNS = (
    "hora_partida_prevista",
    "dia_semana",
    "codigo_tipo_linha",
    "icao_origem",
    "icao_empresa",
)

DAYPART_HOUR_RANGES = {
    "pct_morning": (6, 11),
    "pct_afternoon": (12, 17),
    "pct_evening": (18, 23),
}
PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}

# Prior precision (L2 penalty) on each log-odds coefficient: a category with about 150 legs is shrunk by half.
PRIOR_STRENGTH = 20.0
NUM_HASHED_FEATURES = 2**15
# Training stops when the loss converges. Reaching this iteration limit is treated as an error.
MAX_TRAINING_STEPS = 5_000


def _label_rated_legs(legs: DataFrame) -> DataFrame:
    return legs.filter(F.col("atraso_partida_min").isNotNull()).withColumn(
        "is_late", ~F.col("partida_pontual")
    )


def compute_delay_quantiles(
    legs: DataFrame, percentiles: Mapping[str, int] = PERCENTILES
) -> DataFrame:
    """Compute nearest-rank percentiles of departure delay for each origin.

    Plausible delays take only 1,561 integer values, so a histogram is smaller than a quantile sketch.
    It is also exact, and avoids skew by spreading a busy airport over many reducers.
    """
    delay = F.col("atraso_partida_min")
    origin_window = Window.partitionBy("icao_origem")
    histogram = _label_rated_legs(legs).groupBy("icao_origem", delay).count()
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(origin_window.orderBy(delay)),
            "rated_legs": F.sum("count").over(origin_window),
        }
    )
    return cumulative.groupBy("icao_origem", "rated_legs").agg(
        *(
            F.min(
                F.when(F.col("so_far") * 100 >= F.col("rated_legs") * percent, delay)
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )


def estimate_factor_effects(legs: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Estimate the delay minutes added by each hour, weekday, line type, origin and carrier, controlling for the rest."""
    effects = additive_effects(legs, FACTOR_COLUMNS, "atraso_partida_min", penalty)
    return effects.withColumnsRenamed(
        {"rows": "legs", "baseline": "baseline_min", "effect": "effect_min"}
    )


def cluster_airports(legs: DataFrame, k: int = 3, min_legs: int = 10) -> DataFrame:
    """Cluster origin airports by their morning, afternoon and evening late-departure rates."""
    dayparts = {
        name: F.col("hora_partida_prevista").between(*hours)
        for name, hours in DAYPART_HOUR_RANGES.items()
    }
    late_rates = (
        F.try_divide(
            F.count_if(in_daypart & F.col("is_late")) * 100, F.count_if(in_daypart)
        ).alias(name)
        for name, in_daypart in dayparts.items()
    )
    has_min_legs = all_of(
        F.count_if(in_daypart) >= max(min_legs, 1) for in_daypart in dayparts.values()
    )
    legs_by_origin = (
        _label_rated_legs(legs)
        .filter(is_non_empty("icao_origem"))
        .groupBy("icao_origem")
    )
    airports = legs_by_origin.agg(*late_rates, has_min_legs.alias("busy"))
    return cluster(airports.filter("busy").drop("busy"), list(dayparts), k)


def train_lateness_model(legs: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to predict late departures and save it to `model_path`, which must not exist.

    Legs with identical features and label are first aggregated into one weighted row, so the solver does not
    rescan them on every iteration. Feature hashing needs no vocabulary, so the model can score null and unseen codes.
    """
    weighted_rows = checkpoint(
        _label_rated_legs(legs)
        .groupBy(*FACTOR_COLUMNS, F.col("is_late").cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # Add one pseudo-observation per class, with null features, so the fit is defined for any input.
    prior = literal_frame(
        legs.sparkSession, [(0.0, 1.0), (1.0, 1.0)], "label double, weight double"
    )
    training_data = weighted_rows.unionByName(prior, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=list(FACTOR_COLUMNS),
        categoricalCols=list(FACTOR_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / training_data.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=MAX_TRAINING_STEPS,
    )
    model = Pipeline(stages=[hasher, regression]).fit(training_data)
    if model.stages[-1].summary.totalIterations >= MAX_TRAINING_STEPS:
        raise ConvergenceError(
            f"The lateness model did not converge in {MAX_TRAINING_STEPS} steps."
        )
    model.save(model_path)


def score_lateness(legs: DataFrame, model_path: str) -> DataFrame:
    """Score flown or scheduled legs with the saved model, adding a `late_probability` column."""
    scored = PipelineModel.load(model_path).transform(legs)
    # Round for reproducibility: further digits depend on the completion order of the training tasks.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select(*legs.columns, probability.alias("late_probability"))


def backtest_lateness(legs: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on legs scheduled before `cutoff`, and return predictions and actual outcomes for later rated legs."""
    before_cutoff = F.col("partida_prevista") < timestamp_ntz_literal(cutoff)
    train_lateness_model(legs.filter(before_cutoff), model_path)
    return score_lateness(
        _label_rated_legs(legs.filter(~before_cutoff)), model_path
    ).select(*LEG_KEY, "is_late", "late_probability")
