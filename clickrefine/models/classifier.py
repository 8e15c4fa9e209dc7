"""Binary classifier shared by the models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrefine.scratch import stage

REGULARISATION = 0.01


def with_probability(
    df: DataFrame,
    output_col: str,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a logistic regression on `examples` and add the probability that `label_col` is true to `df`.

    If the examples do not contain both classes, no model is fitted and every row gets the smoothed base rate.
    """
    training = stage(
        examples.select(*feature_cols, F.col(label_col).cast("double").alias("label")),
        yes=F.sum("label"),
    )
    positives = training.measures["yes"] or 0
    if positives in (0, training.row_count):
        return df.withColumn(
            output_col, F.lit((positives + 1) / (training.row_count + 2))
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = LogisticRegression(regParam=REGULARISATION).fit(
        assembler.transform(training.rows)
    )
    # Score with a column expression to stay within whole-stage codegen and avoid building a vector per row.
    weights = zip(feature_cols, model.coefficients.toArray().tolist())
    log_odds = sum(
        (F.col(feature) * weight for feature, weight in weights), model.intercept
    )
    return df.withColumn(output_col, 1 / (1 + F.exp(-log_odds)))
