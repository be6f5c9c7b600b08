"""Cluster suppliers into segments by activity and product mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.plans.intake import is_perishable
from stowline.plans.volumes import is_valid_volume
from stowline.scratch import materialize

FEATURES = (
    "log_rows",
    "surplus_share",
    "excise_share",
    "perishable_share",
    "log_volume",
)

# Features with a smaller standard deviation are constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def build_supplier_profiles(loads_df: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each known supplier."""
    volume = F.col("volume_sm")
    return (
        loads_df.filter("supplier_id <> 0")
        .groupBy("supplier_id")
        .agg(
            F.log(F.count("*")).alias("log_rows"),
            F.expr("avg(int(is_surplus = 1)) AS surplus_share"),
            F.expr("avg(int(has_excise = 1)) AS excise_share"),
            F.avg(is_perishable().cast("int")).alias("perishable_share"),
            F.zeroifnull(F.avg(F.when(is_valid_volume(volume), F.log(volume)))).alias(
                "log_volume"
            ),
        )
    )


def segment_suppliers(
    profiles_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each supplier a `segment` using k-means on the standardised features."""
    profiles_df = materialize(profiles_df)
    feature_stats = profiles_df.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES]
    ).first()
    if feature_stats.log_rows[0] is None:
        return profiles_df.withColumn("segment", F.lit(0))

    scaled_cols = {
        f"scaled_{name}": (
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        )
        for name, (mean, stddev) in feature_stats.asDict().items()
    }
    features_df = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(profiles_df.withColumns(scaled_cols))
    # Unlike the default solver, the row solver handles fewer distinct suppliers than clusters.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=60,
        tol=1e-2,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).select(*profiles_df.columns, "segment")
