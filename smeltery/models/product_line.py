"""Predict missing product lines."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit

from smeltery.functions.text import UNKNOWN
from smeltery.models.fitting import fit
from smeltery.plans.gold import Star

# Every fifth product with a known line is held out from training to measure accuracy.
HOLDOUT_MODULUS = 5

# Feature tokens: the words in the product name, a separate token for the first word (usually the
# brand), the category and the log-scale cost bucket.
_WORDS = r"regexp_extract_all(upper(coalesce(product_name, '')), r'\S+', 0)"
FEATURE_TOKENS = f"""array_union({_WORDS}, array_compact(array(
    'first word ' || get({_WORDS}, 0),
    'category ' || upper(trim(category_id)),
    'cost ' || int(log1p(greatest(cost, 0))))))"""
NUM_HASH_FEATURES = 2**14


def predict_product_lines(products_df: DataFrame) -> DataFrame:
    """Return a ``predicted_line`` for the unlabeled and holdout rows of the product dimension.

    L1 (lasso) regularization makes the model ignore uninformative words such as colors and sizes.
    """
    should_score = (col("product_line") == UNKNOWN) | (
        col("product_key") % HOLDOUT_MODULUS == 0
    )
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    features_df = hasher.transform(
        products_df.withColumn("clues", expr(FEATURE_TOKENS))
    )
    scoring_df = features_df.filter(should_score)
    train_df = features_df.filter(~should_score)

    # Safe to collect: the silver layer maps product lines to a small, fixed set of labels.
    class_counts = dict(sorted(train_df.groupBy("product_line").count().collect()))
    classes = lit(list(class_counts)).cast("array<string>")
    if len(class_counts) > 1:
        labeled_df = train_df.withColumn(
            "label", array_position(classes, col("product_line")) - 1
        )
        # The penalty must outweigh spurious correlations, which scale as 1 / sqrt(row count).
        reg_param = sum(class_counts.values()) ** -0.5 / 2
        estimator = LogisticRegression(
            regParam=reg_param, elasticNetParam=1, maxIter=25, tol=1e-3
        )
        scoring_df = fit(estimator, labeled_df).transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn("prediction", lit(0))
    predicted_line = get(classes, col("prediction").cast("int")).alias("predicted_line")
    return scoring_df.select(
        "product_key", "product_number", "product_line", predicted_line
    )


def infer_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product lines for a dataset's unlabeled products and a 20% holdout of the rest."""
    return predict_product_lines(Star.of_dataset(spark, data_dir).dim_product)
