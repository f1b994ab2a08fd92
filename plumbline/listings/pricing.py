"""A baseline model that predicts listing price from a home's features.

The model is a ridge regression on log price, so size and location have multiplicative effects.
Location and house type use feature hashing: the model size is independent of the data size, no
vocabulary has to be collected, and unseen categories contribute nothing.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, log, when

_CATEGORICAL_FEATURES = ["city", "county", "zipcode", "housetype"]
FEATURES = [*_CATEGORICAL_FEATURES, "beds", "baths", "sqft", "built"]

_NUM_HASH_FEATURES = 2**14

# L2 regularization strength, expressed as an equivalent number of listings.
_PRIOR_LISTINGS = 0.5

# Keeps the estimate finite and positive, even for extreme feature values.
_LOG_PRICE_RANGE = (0.0, 25.0)


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _features() -> dict[str, Column]:
    """Build the feature columns. Numeric ones are centered, scaled to about unit range and given a null indicator."""
    numeric_features = {
        "size": log(col("sqft") / 1_700),
        "beds": (col("beds") - 3.0) / 3,
        "baths": (col("baths") - 2.0) / 3,
        "built": (col("built") - 1_975.0) / 50,
    }
    features = {f"_{name}": col(name) for name in _CATEGORICAL_FEATURES}
    for name, value in numeric_features.items():
        features[f"_{name}"] = coalesce(_clamp(value, -4.0, 4.0), lit(0.0))
        features[f"_no_{name}"] = value.isNull().cast("double")
    return features


def fit_price_model(homes: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``listingprice``. Raises ``ValueError`` if ``homes`` is empty."""
    row_count = homes.count()
    if row_count == 0:
        raise ValueError("there are no homes to learn from")
    features = _features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="_vector", numFeatures=_NUM_HASH_FEATURES
    )
    ridge = LinearRegression(
        featuresCol="_vector",
        labelCol="_log_price",
        predictionCol="_log_estimate",
        solver="l-bfgs",
        regParam=_PRIOR_LISTINGS / row_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    training_df = homes.withColumns(features | {"_log_price": log("listingprice")})
    return Pipeline(stages=[hasher, ridge]).fit(training_df)


def estimate_prices(homes: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``estimated_price``, which is finite and positive in every row."""
    estimate = exp(_clamp(col("_log_estimate"), *_LOG_PRICE_RANGE))
    scored_df = model.transform(homes.withColumns(_features()))
    return scored_df.select(*homes.columns, estimate.alias("estimated_price"))
