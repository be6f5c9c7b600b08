"""Predict the probability that an item is surplus, i.e. not listed on its delivery note."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.times import time_literal
from stowline.operators.ranking import first_per_key
from stowline.plans.codes import normalize_code
from stowline.plans.items import has_event_key

_FEATURES = ("supplier", "packing", "shift", "no_barcode", "excise")

# Inverse prior variance of the log-odds coefficients (L2 penalty). Shrinks rare suppliers towards the average.
_PRIOR_PRECISION = 2.0
_MAX_HASH_BITS = 20


def build_item_examples(loads_df: DataFrame, test_start: str) -> DataFrame:
    """Build one example per item with its features at first scan, its `surplus` label and its `split`.

    Items first scanned before `test_start` are assigned to 'train', the rest to 'test'.
    """
    scan_cols = ["dt", "supplier_id", "tare_type", "barcode", "has_excise"]
    scans_df = loads_df.filter(has_event_key()).select(
        "shk_id", *scan_cols, "is_surplus"
    )
    return first_per_key(
        scans_df, ["shk_id"], scan_cols, surplus=F.expr("max(int(is_surplus = 1))")
    ).select(
        "shk_id",
        F.when(F.col("dt") < time_literal(test_start), "train")
        .otherwise("test")
        .alias("split"),
        "surplus",
        F.col("supplier_id").cast("string").alias("supplier"),
        normalize_code(F.col("tare_type")).alias("packing"),
        F.expr("string(hour(dt) DIV 6) AS shift"),
        F.expr("trim(barcode) = '' AS no_barcode"),
        F.expr("has_excise = 1 AS excise"),
    )


def train(examples_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the 'train' split and save it to a new directory.

    Feature hashing avoids collecting a vocabulary and needs no special handling for unseen categories.
    """
    train_df = examples_df.filter("split = 'train'").select("surplus", *_FEATURES)
    row_count, supplier_count = train_df.agg(
        F.count("*"), F.approx_count_distinct("supplier")
    ).first()
    # Laplace smoothing: one featureless example per class keeps the odds finite for any training set.
    smoothing_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS surplus"
    )

    num_features = 1 << min((32 * (supplier_count + 32)).bit_length(), _MAX_HASH_BITS)
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=num_features
    )
    classifier = LogisticRegression(
        labelCol="surplus",
        regParam=_PRIOR_PRECISION / (row_count + 2),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = classifier.fit(
        hasher.transform(train_df.unionByName(smoothing_df, allowMissingColumns=True))
    )
    PipelineModel([hasher, model]).save(model_path)


def score(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Score each example with the saved model, returning its surplus probability as `risk`."""
    predictions_df = PipelineModel.load(model_path).transform(examples_df)
    return predictions_df.select(
        "shk_id", "split", "surplus", vector_to_array("probability")[1].alias("risk")
    )
