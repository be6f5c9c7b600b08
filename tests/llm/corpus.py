"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stowline.llm.tables import TABLES

Document = tuple[int | None, str | None]

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row content copies bucket key id ids words new fingerprint mask minimum kept keep_id score toxic trains block "
    "payload page original record vector leaves first start _key _salt stays text_hash found"
).split()


def generate_text(num_words: int, seed: int, vocabulary: int = 2000) -> str:
    """Generate sentences of synthetic words with a skewed distribution: a few are frequent and most are rare."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vé zü".split()
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "Ünïcode 日本語 🙂 it's here and\x1fthere\x00too"),
    (6, "the same  text twice"),
    (7, "the same\ttext\r\ntwice"),
    (8, "a row that is repeated"),
    (8, "a row that is repeated"),
    (9, "one id with"),
    (9, "two different texts"),
    (None, "a row without an id"),
    (None, "One"),
    (-5, generate_text(60_000, seed=1)),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`. If `clashing`, add columns with edge-case names and types."""
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(doc_id=i, text=text) for i, text in rows], _TEXT_SCHEMA
        )
    )
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMN_NAMES` columns, a map column, and a column with a dot in its name."""
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(
        extra_columns
        | {"tags": F.create_map(F.lit("a"), F.lit(1)), "a.b": F.lit(None).cast("int")}
    )


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in `data_dir` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus_folder(folder: Path, **tables: list[dict]) -> str:
    """Write a corpus folder with the given rows. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


_TEXT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
