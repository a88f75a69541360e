"""Logistic regression baseline for comparison with the neural network."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, explode, lit, map_from_arrays

from tallyloom.ml.features import FEATURES, LABEL, with_feature_vector
from tallyloom.ml.metrics import log_loss
from tallyloom.session import cached, create_empty_df

TERMS = ("intercept", *FEATURES)
EFFECT_SCHEMA = "term string, odds_ratio double, rows_used bigint, loss double"


def compute_odds_ratios(df: DataFrame) -> DataFrame:
    """Return each term's odds ratio per unscaled unit, from an unregularized fit to usable rows.

    Iteratively reweighted least squares takes one scan per Newton step and reaches full precision
    in a few steps. If outliers prevent convergence, fall back to L-BFGS, which uses a line search.
    """
    if df.isEmpty():
        return create_empty_df(df.sparkSession, EFFECT_SCHEMA)
    glm = GeneralizedLinearRegression(family="binomial", labelCol=LABEL, tol=1e-7)
    with cached(with_feature_vector(df).select("features", LABEL)) as train_df:
        model = glm.fit(train_df)
        if model.summary.numIterations == glm.getMaxIter():
            model = LogisticRegression(labelCol=LABEL, maxIter=200, tol=1e-12).fit(
                train_df
            )
    coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    logit = sum(
        (col(f) * c for f, c in zip(FEATURES, coefficients[1:])), lit(model.intercept)
    )
    terms = explode(map_from_arrays(lit(list(TERMS)), lit(coefficients)))
    return (
        df.withColumn("probability", 1 / (1 + exp(-logit)))
        .agg(count("*").alias("rows_used"), avg(log_loss()).alias("loss"))
        .select(terms.alias("term", "coefficient"), "rows_used", "loss")
        .select("term", exp("coefficient").alias("odds_ratio"), "rows_used", "loss")
    )
