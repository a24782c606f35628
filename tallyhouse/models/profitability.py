"""Model next year's profitability from the current year's."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    regr_intercept,
    regr_slope,
    tanh,
    when,
)

from tallyhouse.functions.numbers import clip, safe_ratio
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.metrics import asset_returns
from tallyhouse.operators.restatements import pivot_company_years
from tallyhouse.operators.selection import company_selection, get_reported_figures
from tallyhouse.schemas import ASSETS_TAG, PROFIT_TAG
from tallyhouse.storage.scratch import materialize

_FEATURES = ["earning", "is_loss", "mean_earning", "loss_rate", "log_assets"]
# Scale for the tanh transform of returns, which limits the leverage of a 1,000x scale error.
_TYPICAL_RETURN = 0.1
# Round coefficients to remove floating-point noise from the order in which task results are summed.
_COEFFICIENT_DECIMALS = 5


def fit_profit_persistence(
    facts: DataFrame, filings: DataFrame, scheme: IndustryScheme
) -> DataFrame:
    """Fit an OLS regression of next year's return on assets on this year's, per industry.

    Returns are clipped to [-1, 1]. The slope and intercept are null if the predictor is constant.
    """
    returns = asset_returns(facts, filings, scheme).withColumn(
        "earlier", clip(col("return_on_assets"))
    )
    pairs = returns.withColumn("later", _next_year_value("earlier")).filter(
        isnotnull("later")
    )
    has_variance = F.min("earlier") < F.max("earlier")
    return pairs.groupBy("industry").agg(
        count("*").alias("n_pairs"),
        when(has_variance, regr_slope("later", "earlier")).alias("slope"),
        when(has_variance, regr_intercept("later", "earlier")).alias("intercept"),
    )


def predict_loss_probabilities(
    facts: DataFrame, filings: DataFrame, first_scored_year: int
) -> DataFrame:
    """Predict next year's loss probability for each company-year from ``first_scored_year`` on.

    A logistic regression is trained on the earlier years only. Its features are the company's
    current return and size and its history to date. ``next_loss`` is the label, where known.
    """
    examples = materialize(_build_examples(facts, filings), "loss-cases")
    is_scored = col("year") >= first_scored_year
    log_odds = _fit_log_odds(examples.filter(~is_scored & isnotnull("next_loss")))
    probability = (1 / (1 + exp(-log_odds))).alias("loss_probability")
    return examples.filter(is_scored).select("cik", "year", "next_loss", probability)


def _next_year_value(column: str) -> Column:
    return F.max(column).over(
        Window.partitionBy("cik").orderBy("year").rangeBetween(1, 1)
    )


def _build_examples(facts: DataFrame, filings: DataFrame) -> DataFrame:
    tags = {"profits": PROFIT_TAG, "assets": ASSETS_TAG}
    reported = get_reported_figures(facts, filings, company_selection(tags.values()))
    labelled = pivot_company_years(reported, tags).withColumn(
        "next_loss", _next_year_value("profits") < 0
    )
    scaled_return = tanh(safe_ratio(col("profits"), col("assets")) / _TYPICAL_RETURN)
    is_loss = (col("profits") < 0).cast("double")
    expanding_window = Window.partitionBy("cik").orderBy("year")
    return labelled.filter("profits IS NOT NULL AND assets > 0").withColumns(
        {
            "earning": scaled_return,
            "is_loss": is_loss,
            "mean_earning": avg(scaled_return).over(expanding_window),
            "loss_rate": avg(is_loss).over(expanding_window),
            "log_assets": log("assets"),
        }
    )


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression.

    Falls back to the smoothed base rate if either class is missing from the training data.
    """
    n_positive, n_negative = training_df.selectExpr(
        "count_if(next_loss)", "count_if(NOT next_loss)"
    ).first()
    if not n_positive or not n_negative:
        return lit(math.log((n_positive + 1) / (n_negative + 1)))
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training_df.withColumn("label", col("next_loss").cast("double"))
    )
    model = LogisticRegression(regParam=0.01).fit(examples)
    weights = (
        round(float(weight), _COEFFICIENT_DECIMALS) for weight in model.coefficients
    )
    terms = (col(name) * weight for name, weight in zip(_FEATURES, weights))
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
