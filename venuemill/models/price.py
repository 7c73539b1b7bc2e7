"""Price level prediction from category and options, using ridge regression."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    concat,
    count,
    greatest,
    least,
    lit,
    size,
    stddev_pop,
)

from venuemill.functions.values import price_level
from venuemill.models.common import (
    SCORE_DIGITS,
    UNBOUNDED_MAX_ITER,
    fit_features,
    option_terms,
    with_buckets,
    with_split,
)
from venuemill.operators.balance import repartition_if_small
from venuemill.schemas import OPTION_COLUMNS
from venuemill.session import materialize

# Up to this many features, the normal equations are solved in one pass. Above it, L-BFGS finds the same optimum.
_MAX_DIRECT_FEATURES = 2000
# Regularization strength: the coefficient of a term that occurs in this many restaurants is shrunk by about half.
SHRINKAGE_ROWS = 10


def predict_price_levels(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's ``predicted_level`` from 1 to 4, fitting on the ``train`` split only."""
    category = array_compact(array(concat(lit("category: "), "restaurant_category")))
    terms = concat(category, option_terms((*OPTION_COLUMNS, "doesnt_offer")))
    df = repartition_if_small(restaurants, "id").select(
        "id", price_level().alias("label"), terms.alias("terms")
    )
    df = with_split(materialize(with_buckets(df).drop("terms")), "id")
    train = df.filter("split = 'train'")
    summary = train.agg(
        count("*"), avg("label"), stddev_pop("label"), F.max(size("buckets"))
    )
    num_examples, mean, stddev, max_terms = summary.first()
    if not max_terms or not stddev:
        return df.select(
            "id", "label", "split", lit(mean).cast("double").alias("predicted_level")
        )

    vectorizer = fit_features(train)
    train_features = vectorizer.transform(train)
    num_features = train_features.schema["features"].metadata["ml_attr"]["num_attrs"]
    solver = "normal" if num_features <= _MAX_DIRECT_FEATURES else "l-bfgs"
    ridge = LinearRegression(
        solver=solver, regParam=SHRINKAGE_ROWS / num_examples, standardization=False
    )
    scored = (
        ridge.setMaxIter(UNBOUNDED_MAX_ITER)
        .fit(train_features)
        .transform(vectorizer.transform(df))
    )
    level = F.round(least(greatest("prediction", lit(1.0)), lit(4.0)), SCORE_DIGITS)
    return scored.select("id", "label", "split", level.alias("predicted_level"))
