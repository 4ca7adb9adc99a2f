"""Aggregate expressions for model evaluation metrics. Rows with a null prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, sqrt


def rmse(label_col: str, prediction_col: str) -> Column:
    """Return the root mean squared error, or null if there are no predictions."""
    error = col(prediction_col) - col(label_col)
    return sqrt(avg(error * error))


def accuracy(label_col: str, prediction_col: str) -> Column:
    """Return the fraction of predictions that equal the label, or null if there are no predictions."""
    return avg((col(prediction_col) == col(label_col)).cast("double"))
