"""Ridge regression of a numeric target on categorical factors."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.errors import ConvergenceError
from varve.scratch import checkpoint

MAX_STEPS = 10_000
_MAX_LEVELS = 2**31 - 1


def additive_effects(
    rows: DataFrame,
    factors: Sequence[str],
    target: str,
    penalty: float,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit an additive model and return one row per `factor` and `factor_value`, treating null as its own level.

    Each level has its row count (`rows`), the overall mean (`baseline`) and its `effect`. A row's prediction is
    the baseline plus the effects of its levels. The effects minimise the mean squared error plus `penalty` times
    the sum of their squares. Rows with the same levels are first aggregated into one weighted cell, so the input
    is scanned once regardless of the number of solver iterations.

    Raises `ConvergenceError` unless every effect is provably within `tolerance` of its optimum.
    """
    cells = checkpoint(
        rows.filter(F.col(target).isNotNull())
        .groupBy(*factors)
        .agg(F.count("*").alias("weight"), F.sum(target).alias("total"))
        .withColumns({name: F.col(name).cast("string") for name in factors})
    )
    row_count, target_sum = cells.agg(F.sum("weight"), F.sum("total")).first()
    baseline = target_sum / row_count if row_count else 0.0
    levels = checkpoint(
        cells.unpivot("weight", list(factors), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(F.sum("weight").alias("rows"), F.lit(baseline).alias("baseline"))
    )
    if not row_count:
        return levels.withColumn("effect", F.lit(0.0))

    level_terms = levels.withColumn(
        "terms", F.array(_term(F.col("factor"), F.col("factor_value")))
    )
    observations = cells.select(
        F.array(*(_term(F.lit(name), F.col(name)) for name in factors)).alias("terms"),
        (F.col("total") / F.col("weight") - baseline).alias("label"),
        F.col("weight").cast("double"),
    )
    # Apply the penalty as one pseudo-observation of 0 per level.
    # `regParam` would scale it by the target's standard deviation.
    shrinkage = level_terms.select(
        "terms", F.lit(0.0).alias("label"), F.lit(penalty * row_count).alias("weight")
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_LEVELS
    ).fit(level_terms)
    regression = LinearRegression(
        weightCol="weight",
        predictionCol="effect",
        fitIntercept=False,
        solver="l-bfgs",
        maxIter=MAX_STEPS,
        tol=1e-12,
    )
    train_df = encoder.transform(observations.unionByName(shrinkage))
    model = regression.fit(train_df)

    # The loss is strongly convex (curvature >= 2 * penalty), so the gradient norm bounds the distance to the optimum.
    weighted_residual = (F.col("effect") - F.col("label")) * F.col("weight") / row_count
    residuals = model.transform(train_df).select(
        F.explode("terms").alias("term"), weighted_residual.alias("pull")
    )
    gradients = residuals.groupBy("term").agg(F.sum("pull").alias("slope"))
    error = gradients.agg(F.sqrt(F.sum(F.col("slope") ** 2))).first()[0] / penalty
    if not error <= tolerance:
        raise ConvergenceError(
            f"The effects may be {error:.3g} from their minimum, more than {tolerance}."
        )
    return model.transform(encoder.transform(level_terms)).select(
        *levels.columns, "effect"
    )


def _term(factor: Column, value: Column) -> Column:
    """Build the feature name for a factor level: `factor=value`, or just `factor` if the value is null."""
    return F.concat_ws("=", factor, value)
