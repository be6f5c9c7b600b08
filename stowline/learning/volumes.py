"""Estimate product volumes from supplier and packing features.

The model is additive in log volume. It starts from the global median, then fits the median residual of
each feature group in turn. Medians keep the group effects robust to labels that were recorded in the
wrong unit.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.lookup import lookup_join
from stowline.operators.ranking import most_frequent
from stowline.plans.codes import normalize_code
from stowline.plans.intake import is_perishable
from stowline.plans.volumes import get_current_versions, is_valid_volume
from stowline.scratch import materialize

FOLDS = 5

# Pairs of grouping columns and shrinkage: the label count at which a group's effect is shrunk by half.
_GROUPINGS = (
    ([], 0),
    (["packing", "perishable", "excise"], 2),
    (["supplier_id"], 1),
)
# Prediction for a model with no training labels, in cubic centimetres.
_FALLBACK_VOLUME = 1000.0
# Clamping log volumes to this bound keeps their exponential a finite, positive double.
_MAX_LOGARITHM = 700.0


def build_product_features(loads: DataFrame) -> DataFrame:
    """Return each product's most frequent supplier and packing, and its majority perishable and excise flags."""
    product_loads = loads.filter("nm_id <> 0")

    def mode_per_product(name: str, value: Column) -> DataFrame:
        counts = product_loads.groupBy("nm_id", value.alias(name)).count()
        return counts.groupBy("nm_id").agg(most_frequent(name, "count").alias(name))

    flags = product_loads.groupBy("nm_id").agg(
        (F.avg(is_perishable().cast("int")) > 0.5).alias("perishable"),
        (F.avg("has_excise") > 0.5).alias("excise"),
    )
    return (
        flags.join(
            mode_per_product("supplier_id", F.nullifzero("supplier_id")), "nm_id"
        ).join(
            mode_per_product(
                "packing", F.nullif(normalize_code(F.col("tare_type")), F.lit(""))
            ),
            "nm_id",
        )
        # Hash the packing to a fixed-width key so that `lookup_join` can bound the size of the effects table.
        .withColumn("packing", F.xxhash64("packing"))
    )


def predict_volumes(loads: DataFrame, versions: DataFrame) -> DataFrame:
    """Return `fold`, `known_volume` (null if unlabelled) and `predicted_volume` for each product in `loads`.

    Predictions are out-of-fold: each fold is predicted by a model fitted without its labels, so the error
    on measured products is a fair estimate of the error on the rest. All models are fitted at once.
    """
    labels = (
        get_current_versions(versions)
        .filter(is_valid_volume(F.col("vol")))
        .selectExpr("nm_id", "vol AS known_volume")
    )
    products = materialize(build_product_features(loads).join(labels, "nm_id", "left"))
    max_groups = FOLDS * products.count()

    samples = products.withColumns(
        {
            "fold": F.pmod("nm_id", F.lit(FOLDS)).cast("int"),
            "estimate": F.lit(math.log(_FALLBACK_VOLUME)),
        }
    ).withColumn("model", F.explode(F.lit(list(range(FOLDS)))))
    for group_cols, shrinkage in _GROUPINGS:
        keys = ["model", *group_cols]
        weight = F.count("*") / (F.count("*") + shrinkage)
        effects = materialize(
            samples.filter("fold <> model AND known_volume IS NOT NULL")
            .groupBy(*keys)
            .agg(
                (
                    F.percentile_approx(F.log("known_volume") - F.col("estimate"), 0.5)
                    * weight
                ).alias("effect")
            )
        )
        samples = lookup_join(samples, effects, keys, at_most=max_groups)
        samples = samples.withColumn(
            "estimate", F.col("estimate") + F.zeroifnull("effect")
        ).drop("effect")

    clamped = F.greatest(
        F.least("estimate", F.lit(_MAX_LOGARITHM)), F.lit(-_MAX_LOGARITHM)
    )
    return samples.filter("fold = model").select(
        "nm_id", "fold", "known_volume", F.exp(clamped).alias("predicted_volume")
    )
