"""Entity resolution and conflict detection for item ids, labels and messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions import payloads
from stowline.functions.times import parse_utc, to_destination_time
from stowline.operators.graphs import (
    connected_components,
    link_by_shared_values,
    trace_to_roots,
)
from stowline.operators.lookup import lookup_join
from stowline.operators.parsing import with_pushdown_barrier
from stowline.operators.ranking import last_per_key, most_frequent
from stowline.plans.codes import WHITE_SPACE
from stowline.plans.feed_health import get_messages_with_event_time
from stowline.plans.intake import count_distinct_nonzero
from stowline.plans.pairs import get_valid_pairs
from stowline.schemas import LONG, MESSAGE_ID, columns
from stowline.scratch import materialize

# Physical identifiers that stay the same when an item is assigned a new id.
PHYSICAL_ID_COLUMNS = ("wbsticker_id", "imei", "serial_number")


def apply_event_corrections(archive: DataFrame) -> DataFrame:
    """Return the final version of each event (item and time): its latest correction, or else its latest message."""
    messages = get_messages_with_event_time(
        archive.filter(F.isnotnull("shk_id")),
        "shk_id",
        "correction_dt",
        "state_id",
        "place_id",
    )
    versions = messages.select(
        "shk_id",
        to_destination_time(F.col("event_utc")).alias("event_local"),
        *MESSAGE_ID.names,
        "state_id",
        "place_id",
        parse_utc(F.col("correction_dt")).alias("corrected_utc"),
        "msg_time",
    )
    order_cols = ["corrected_utc", "msg_time", *MESSAGE_ID.names]
    return last_per_key(
        versions, ["shk_id", "event_local"], order_cols, messages=F.count("*")
    ).drop("msg_time")


def find_multi_variant_items(records: DataFrame) -> DataFrame:
    """Find items with multiple variants in the two-field feed, along with each item's most frequent variant."""
    return (
        get_valid_pairs(records)
        .groupBy("shk_id", "chrt_id")
        .agg(
            F.count("*").alias("sent"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .groupBy("shk_id")
        .agg(
            F.count("*").alias("variants"),
            F.sum("sent").alias("messages"),
            most_frequent("chrt_id", "sent").alias("top_chrt_id"),
            F.max("sent").alias("top_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter("variants > 1")
    )


def find_multi_variant_barcodes(loads: DataFrame) -> DataFrame:
    """Find barcodes that were loaded for more than one variant, after trimming whitespace."""
    valid_df = loads.withColumn(
        "barcode", F.btrim("barcode", F.lit(WHITE_SPACE))
    ).filter("chrt_id <> 0 AND barcode <> ''")
    conflicts = (
        valid_df.groupBy("barcode", "chrt_id")
        .count()
        .groupBy("barcode")
        .agg(
            F.count("*").alias("variants"),
            F.sum("count").alias("row_count"),
            most_frequent("chrt_id", "count").alias("top_chrt_id"),
        )
        .filter("variants > 1")
    )
    product_counts = valid_df.groupBy("barcode").agg(
        count_distinct_nonzero("nm_id").alias("products")
    )
    return conflicts.join(product_counts, "barcode").select(
        "barcode", "variants", "products", "row_count", "top_chrt_id"
    )


def extract_external_ids(loads: DataFrame) -> DataFrame:
    """Extract the string and integer ids in each item's ext_ids object by JSON key, with their earliest event time."""
    ext_ids = F.col("ext_ids")
    number = payloads.number_literal(F.col("element"))
    integer = F.when(number == "-0", "0").when(number.rlike(r"\A-?\d+\z"), number)
    return (
        loads.filter(
            (F.col("shk_id") != 0)
            & F.when(ext_ids.contains("{"), payloads.is_strict_json_object(ext_ids))
        )
        .select("shk_id", "dt", F.explode(payloads.parse_tagged_map(ext_ids)))
        .select(
            "shk_id",
            "dt",
            "key",
            F.explode(payloads.parse_tagged_array(F.col("value"))).alias("element"),
        )
        .withColumn(
            "id_value", F.coalesce(payloads.string_value(F.col("element")), integer)
        )
        .filter(F.isnotnull("id_value"))
        .groupBy(
            "shk_id", payloads.string_value(F.col("key")).alias("id_kind"), "id_value"
        )
        .agg(F.min("dt").alias("first_dt"))
    )


def resolve_physical_items(archive: DataFrame) -> DataFrame:
    """Assign each item id to a group of ids linked, directly or transitively, by shared physical identifiers."""
    valid_df = archive.filter("shk_id > 0")
    exploded_ids = F.posexplode(F.array(*PHYSICAL_ID_COLUMNS)).alias("kind", "mark")
    physical_ids = valid_df.select("shk_id", exploded_ids).filter("mark > 0")
    components = connected_components(
        link_by_shared_values(physical_ids, "shk_id"), group_size=F.count("*")
    )
    return (
        valid_df.select("shk_id")
        .distinct()
        .join(components.withColumnRenamed("node", "shk_id"), "shk_id", "left")
        .selectExpr(
            "shk_id",
            "coalesce(component, shk_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def group_connected_variants(records: DataFrame) -> DataFrame:
    """Assign each variant to a group of variants linked, directly or transitively, by shared items."""
    pairs = materialize(get_valid_pairs(records).select("shk_id", "chrt_id").distinct())
    components = connected_components(link_by_shared_values(pairs, "chrt_id")).toDF(
        "chrt_id", "component"
    )
    # All variants of an item are in one group, so count the item once, under its lowest variant id.
    min_variants = (
        pairs.groupBy("shk_id")
        .agg(F.min("chrt_id").alias("chrt_id"))
        .selectExpr("chrt_id", "1 AS items")
    )
    variants = materialize(
        min_variants.unionByName(pairs.selectExpr("chrt_id", "0 AS items"))
        .groupBy("chrt_id")
        .agg(F.sum("items").alias("items"))
        .join(components, "chrt_id", "left")
        .selectExpr("chrt_id", "coalesce(component, chrt_id) AS group_id", "items")
    )
    groups = variants.groupBy("group_id").agg(
        F.count("*").alias("group_variants"), F.sum("items").alias("group_items")
    )
    return lookup_join(
        variants.drop("items"), groups, ["group_id"], at_most=variants.count()
    )


def trace_original_item_ids(loads: DataFrame) -> DataFrame:
    """Trace each loaded item to its original id by following prev_shk in ext_ids.

    The status is 'original', 'traced', 'lost' (the original id was never loaded) or 'loop'.
    """
    valid_df = loads.filter("shk_id <> 0")
    ext_ids = F.col("ext_ids")
    # JSON keys can contain escape sequences, so also parse any string with a backslash.
    may_have_parent = (
        ext_ids.contains("prev_shk") | ext_ids.contains("\\")
    ) & payloads.is_strict_json_object(ext_ids)
    parent_id = F.when(
        may_have_parent,
        payloads.parse_object(ext_ids, columns(prev_shk=LONG))["prev_shk"],
    )
    edges = (
        with_pushdown_barrier(valid_df, "prev_shk", parent_id)
        .filter("prev_shk > 0")
        .groupBy(F.col("shk_id").alias("node"))
        .agg(F.min("prev_shk").alias("parent"))
    )
    items = valid_df.select("shk_id").distinct()
    lineage = lookup_join(
        trace_to_roots(edges),
        items.selectExpr("shk_id AS root", "true AS root_is_loaded"),
        ["root"],
    )
    is_original = F.isnull("node")
    return items.join(lineage, F.col("shk_id") == F.col("node"), "left").select(
        "shk_id",
        F.when(is_original, F.col("shk_id"))
        .otherwise(F.col("root"))
        .alias("origin_shk_id"),
        F.when(is_original, 0).otherwise(F.col("hops")).alias("hops"),
        F.when(is_original, "original")
        .when(F.isnull("root"), "loop")
        .when(F.col("root_is_loaded"), "traced")
        .otherwise("lost")
        .alias("status"),
    )
