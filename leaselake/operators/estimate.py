"""Monthly-rent estimation for properties without a plausible rent.

A log-linear model learnt with Spark ML on the silver properties:

    log(monthly_rent) ~ log(purchase_price) + log(area_m2) + city

Prices and areas that are missing or not positive are imputed with the
training median; the city enters as a one-hot vector (unknown cities map to
an extra slot). Training and scoring are distributed Spark ML stages; nothing
is collected to the driver but the fitted coefficients.

A rent is *plausible* when it is positive and, if the purchase price is
known, between ``MIN_RENT_TO_PRICE`` and ``MAX_RENT_TO_PRICE`` of it per
month; every property without a plausible rent gets an estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Plausible monthly rent as a share of the purchase price.
MIN_RENT_TO_PRICE = 0.001
MAX_RENT_TO_PRICE = 0.05

FEATURE_COLUMNS = ["property_id", "purchase_price", "area_m2", "city_id"]


def _positive_log(c: str) -> Column:
    return F.when(F.col(c) > 0, F.log(F.col(c).cast("double")))


def plausible_rent(rent: str = "monthly_rent", price: str = "purchase_price") -> Column:
    """True when the rent is positive and in the plausible band of the price."""
    ratio = F.try_divide(F.col(rent).cast("double"), F.col(price).cast("double"))
    in_band = ratio.between(MIN_RENT_TO_PRICE, MAX_RENT_TO_PRICE)
    price_known = F.col(price).isNotNull() & (F.col(price) > 0)
    return F.coalesce(F.col(rent) > 0, F.lit(False)) & (~price_known | in_band)


def _features(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(
        *FEATURE_COLUMNS,
        *extra,
        _positive_log("purchase_price").alias("log_price"),
        _positive_log("area_m2").alias("log_area"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("none")).alias("city_key"),
    )


def fit_rent_model(training: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the model on the rows of ``training`` (property_id,
    purchase_price, area_m2, city_id, monthly_rent) with a plausible rent."""
    rows = training.where(plausible_rent()).withColumn("log_rent", F.log(F.col("monthly_rent").cast("double")))
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["log_price", "log_area"], outputCols=["log_price_f", "log_area_f"], strategy="median"),
            StringIndexer(inputCol="city_key", outputCol="city_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["city_index"], outputCols=["city_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["log_price_f", "log_area_f", "city_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="log_rent", solver="l-bfgs", regParam=reg_param, elasticNetParam=0.0),
        ]
    )
    return pipeline.fit(_features(rows, "log_rent"))


def predict_rent(model: PipelineModel, properties: DataFrame) -> DataFrame:
    """``(property_id, estimated_rent)`` for each row of ``properties``."""
    scored = model.transform(_features(properties))
    return scored.select("property_id", F.round(F.exp("prediction")).cast("bigint").alias("estimated_rent"))


def estimate_rent(training: DataFrame, properties: DataFrame) -> DataFrame:
    """Train on ``training`` (silver properties with their city_id) and
    estimate a rent for every row of ``properties`` (same columns) without a
    plausible one. Output: property_id, city_id, area_m2, purchase_price,
    monthly_rent, estimated_rent and reason (``missing``, ``not_positive``
    or ``outside_price_band``)."""
    columns = [*FEATURE_COLUMNS, "monthly_rent"]
    model = fit_rent_model(training.select(*columns))
    targets = properties.where(~plausible_rent()).select(*columns)
    reason = (
        F.when(F.col("monthly_rent").isNull(), F.lit("missing"))
        .when(F.col("monthly_rent") <= 0, F.lit("not_positive"))
        .otherwise(F.lit("outside_price_band"))
    )
    scored = model.transform(_features(targets, "monthly_rent"))
    return scored.select(
        "property_id",
        "city_id",
        "area_m2",
        "purchase_price",
        "monthly_rent",
        F.round(F.exp("prediction")).cast("bigint").alias("estimated_rent"),
        reason.alias("reason"),
    )
