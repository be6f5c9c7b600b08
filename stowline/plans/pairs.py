"""Rules for the second job, which matches each two-field message to its item's first message in the same batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.times import floor_time
from stowline.operators.conform import get_accepted_rows, conform
from stowline.operators.lookup import any_self_join
from stowline.operators.parsing import parse_messages
from stowline.operators.sequences import with_row_index
from stowline.plans.items import STAGED_COLUMNS, with_entry
from stowline.schemas import MESSAGE_ID, PAIR_EVENT, PAIR_LOAD
from stowline.scratch import staged_in_files

_PARTNER_COLUMNS = {"shk_id": "shk_id_new", "chrt_id": "chrt_id_new"}


def clean_pairs(records: DataFrame) -> DataFrame:
    """Parse and conform two-field records. Missing ids default to 0; messages with a negative id are rejected."""
    targets = [STAGED_COLUMNS[name] for name in PAIR_EVENT.names]
    return conform(parse_messages(records, PAIR_EVENT), targets)


def get_valid_pairs(records: DataFrame) -> DataFrame:
    """Return the parsed messages whose item id and variant id are both positive."""
    return parse_messages(records, PAIR_EVENT).filter("shk_id > 0 AND chrt_id > 0")


def self_match(pairs: DataFrame, row_count: int | None = None) -> DataFrame:
    """Self-join and tag staged, accepted pairs (at most `row_count`). Without `batch_id`, treat them as one batch."""
    join_keys = [name for name in ("batch_id", "shk_id") if name in pairs.columns]
    return with_entry(
        any_self_join(
            pairs, join_keys, MESSAGE_ID.names, _PARTNER_COLUMNS, at_most=row_count
        )
    )


def self_match_per_trigger(
    records: DataFrame, interval_seconds: int, max_batch_size: int
) -> DataFrame:
    """Reproduce the streaming job's output for a given trigger interval in one pass over stored records.

    Each msg_time interval (`batch_start`) is split, in arrival order, into batches (`batch_no`) of up to
    `max_batch_size` messages. Rejected messages count toward the batch size but produce no output rows.
    """
    messages = clean_pairs(records).select(
        *MESSAGE_ID.names,
        *PAIR_EVENT.names,
        "msg_time",
        "unfit_fields",
        floor_time(F.col("msg_time"), interval_seconds).alias("batch_start"),
    )
    with staged_in_files(messages) as staged:
        numbered = with_row_index(
            staged, ["batch_start"], ["msg_time", *MESSAGE_ID.names], "position"
        )
    batched = get_accepted_rows(numbered).withColumn(
        "batch_no", F.expr(f"int(position DIV {max_batch_size})")
    )
    # The batch size bounds each window partition, so a hot key cannot overload a task.
    item_window = Window.partitionBy("batch_start", "batch_no", "shk_id").orderBy(
        *MESSAGE_ID.names
    )
    matched = batched.withColumns(
        {
            alias: F.first(name).over(item_window)
            for name, alias in _PARTNER_COLUMNS.items()
        }
    )
    return with_entry(matched).select(
        *MESSAGE_ID.names, "batch_start", "batch_no", *PAIR_LOAD.names
    )
