"""Logistic scorecard: an interpretable baseline that requires no trained model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stayscore.functions.numeric import round_even

# Scorecard coefficient for each term, in log-odds.
POINTS = {
    "intercept": -1.5,
    "contract_monthly": 1.8,
    "contract_biennial": -1.2,
    "monthly_charges": 0.018,
    "tenure_months": -0.05,
    "fiber": 0.9,
    "online_security": -0.7,
    "tech_support": -0.6,
    "e_check": 0.7,
    "paperless_billing": 0.35,
    "partner": -0.4,
    "dependents": -0.35,
    "num_tickets": 0.25,
    "senior_citizen": 0.2,
}
# Indicator terms, as (feature, category code). All other terms use the feature column directly.
_INDICATORS = {
    "contract_monthly": ("contract_type", 0),
    "contract_biennial": ("contract_type", 2),
    "fiber": ("internet_service", 2),
    "e_check": ("payment_method", 2),
}
_TERMS = [name for name in POINTS if name != "intercept"]


def log_odds(coefficients: Mapping[str, float] = POINTS) -> Column:
    """Compute each row's log-odds, rounded so floating-point error cannot make a zero sum positive or negative."""
    return round_even(
        sum(
            (coefficients[name] * _term(name) for name in _TERMS),
            lit(coefficients["intercept"]),
        ),
        9,
    )


def refit(labelled: DataFrame) -> dict[str, float]:
    """Fit maximum-likelihood coefficients by iteratively reweighted least squares, with one scan per iteration."""
    terms = labelled.select("churn", *[_term(name).alias(name) for name in _TERMS])
    assembler = VectorAssembler(inputCols=_TERMS, outputCol="features")
    train_df = assembler.transform(terms).select("churn", "features").persist()
    try:
        model = GeneralizedLinearRegression(
            family="binomial", labelCol="churn", tol=1e-7, maxIter=50
        ).fit(train_df)
    finally:
        train_df.unpersist()
    return {
        "intercept": model.intercept,
        **dict(zip(_TERMS, map(float, model.coefficients), strict=True)),
    }


def _term(name: str) -> Column:
    if name not in _INDICATORS:
        return col(name)
    feature, code = _INDICATORS[name]
    return (col(feature) == code).cast("int")
