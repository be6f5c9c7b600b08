"""Find document boundaries in flat, unindexed token files by scanning for the end-of-document ID.

Files are split into blocks, so even a single huge file is scanned in parallel. A prefix scan over small per-block
summaries then gives the start offset of each block's first document and the number of preceding documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.llm.batches import build_list_array
from stowline.llm.shards import open_for_reading, read_range
from stowline.scratch import materialize_as_parquet

_BLOCKS_PER_TASK = 32


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and `length` in bytes of files under `folder` that match `pattern`, without opening them."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files.select("path", "length")


def count_tokens(
    files: DataFrame, end_id: int, id_type: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Count tokens per document in `files` (`path`, `length` in bytes), which contain IDs of NumPy dtype `id_type`.

    Each row has the `path`, the zero-based `doc_number` and token offset (`start`) within that file, `n_tokens`
    including `end_id`, and whether the document is terminated (`ended`). An empty document has one token. Tokens
    after a file's last `end_id` form an unterminated document. Documents can span blocks, but not files.

    Duplicate paths are counted once. Rows with a null, empty files and empty input produce no rows, and other
    columns are ignored. A file that ends partway through an ID is corrupt or has another dtype, and fails the job.
    """
    item_size = np.dtype(id_type).itemsize
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"{end_id} isn't an id of type {id_type}")

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                start = block["first"]
                size = min(block_tokens, block["file_tokens"] - block["first"])
                with open_for_reading(block["path"]) as file:
                    ids = np.frombuffer(
                        read_range(file, start * item_size, size * item_size), id_type
                    )
                is_end = ids == end_id
                is_truncated = bool(
                    start + size == block["file_tokens"] and not is_end[-1]
                )
                is_end[-1] |= is_truncated
                ends = start + 1 + np.flatnonzero(is_end)
                result = (
                    batch.select(["path", "first"])
                    .slice(row_index, 1)
                    .append_column("is_cut_off", [is_truncated])
                )
                yield result.append_column(
                    "ends", build_list_array(ends, np.array([0, len(ends)]))
                )

    scanned = _blocks(files, item_size, block_tokens).mapInArrow(
        find_document_ends,
        "path string, first long, is_cut_off boolean, ends array<long>",
    )
    return _merge_block_spans(
        materialize_as_parquet(
            scanned.withColumns(
                {"documents": F.size("ends"), "last_end": F.array_max("ends")}
            )
        )
    )


def _blocks(files: DataFrame, item_size: int, block_tokens: int) -> DataFrame:
    """Return one row per block with its starting token offset (`first`), repartitioned for parallel scanning."""
    length_error = F.raise_error(
        F.concat("path", F.lit(f" doesn't hold whole ids of {item_size} bytes"))
    )
    token_count = F.when(
        F.col("length") % item_size == 0, F.expr(f"length div {item_size}")
    ).otherwise(length_error)
    file_sizes = (
        files.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max(token_count).alias("file_tokens"))
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.withColumn("first", F.explode(block_starts))
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return blocks.repartition(num_partitions, "path", "first")


def _merge_block_spans(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "first",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(0)).alias(
            "end_before"
        ),
    )
    starts = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.col("documents")
    )
    documents = blocks.join(block_offsets, ["path", "first"]).select(
        "path",
        "documents",
        "documents_before",
        "is_cut_off",
        F.posexplode(
            F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
        ).alias("index", "span"),
    )
    return documents.selectExpr(
        "path",
        "documents_before + index AS doc_number",
        "span.start AS start",
        "span.end - span.start AS n_tokens",
        "NOT (is_cut_off AND index = documents - 1) AS ended",
    )
