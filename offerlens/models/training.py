"""Shared training utilities for the supervised models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

TRAIN = "train"

# Labelled rows are split into this many folds by id, and the first fold is held out.
_N_FOLDS = 5


def usage(label: Column, row_id: Column) -> Column:
    """Assign each row to the 'unlabelled', 'test' or 'train' split. Rows in all three splits are scored."""
    return (
        when(label.isNull(), "unlabelled")
        .when(row_id % _N_FOLDS == 0, "test")
        .otherwise(TRAIN)
    )


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` so that one misparsed price cannot dominate. Nulls become 0."""
    return greatest(least(coalesce(value, lit(0.0)), lit(limit)), lit(-limit))


def with_probability(
    df: DataFrame, training: DataFrame, output_col: str, reg_param: float
) -> DataFrame:
    """Fit a logistic regression of ``label`` on ``features`` and add the predicted probability to ``df``.

    The probability defaults to 0.5 if the training set is empty.
    """
    if training.isEmpty():
        return df.withColumn(output_col, lit(0.5))
    regression = LogisticRegression(
        family="binomial", regParam=reg_param, maxIter=30, tol=1e-4
    )
    return (
        regression.fit(training)
        .transform(df)
        .withColumn(output_col, vector_to_array(col("probability"))[1])
    )
