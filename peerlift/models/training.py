"""Shared training utilities for the MLlib models."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, xxhash64

from peerlift.functions.columns import ColumnOrName, as_column
from peerlift.schemas import CUSTOMER_COL

# One in this many customers is assigned to the holdout set for validation.
HOLDOUT_MODULUS = 5


def with_vector(df: DataFrame, input_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Assemble `input_cols` into a vector in `features`, MLlib's default features column."""
    return df.withColumn(
        "features",
        array_to_vector(array(*[as_column(col).cast("double") for col in input_cols])),
    )


def is_held_out(seed: int) -> Column:
    """Flag holdout customers by hash. Unlike `randomSplit`, the split does not depend on partitioning."""
    return (
        pmod(xxhash64(lit("held out"), lit(seed), CUSTOMER_COL), lit(HOLDOUT_MODULUS))
        == 0
    )


def linear_score(
    input_cols: Sequence[ColumnOrName], coefficients: Iterable[float], intercept: float
) -> Column:
    """Build a linear prediction expression, avoiding the vector assembly and model serialization of `transform`."""
    terms = [
        as_column(col).cast("double") * float(coef)
        for col, coef in zip(input_cols, coefficients)
    ]
    return sum(terms, lit(float(intercept)))


def fit_linear(
    examples: DataFrame,
    input_cols: Sequence[ColumnOrName],
    label: ColumnOrName,
    reg_param: float,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a ridge regression and return its prediction expression, or a literal 0 if `examples` is empty."""
    train_df = with_vector(examples, input_cols).withColumns(
        {"label": as_column(label), "weight": lit(weight)}
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(float(min_label or 0))
    model = LinearRegression(
        weightCol="weight", regParam=reg_param, solver="normal"
    ).fit(train_df)
    return linear_score(input_cols, model.coefficients.toArray(), model.intercept)
