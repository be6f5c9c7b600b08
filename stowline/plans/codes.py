"""Normalization of state and container codes, which may arrive padded, lowercase or with Cyrillic homoglyphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The codes that producers are expected to send.
KNOWN_CODES = {
    "state_id": ("NEW", "RET", "HLD", "CHK", "SRT", "PUT", "DMG"),
    "tare_type": ("BAG", "BOX", "CRT", "PAL"),
}

WHITE_SPACE = " \t\r\n"

# Uppercase Cyrillic homoglyphs and their Latin equivalents.
_CYRILLIC_LOOK_ALIKES = "АВЕКМНОРСТХ"
_LATIN_LETTERS = "ABEKMHOPCTX"


def normalize_code(raw_code: Column) -> Column:
    """Trim and uppercase a code, and replace Cyrillic homoglyphs with Latin letters."""
    return F.translate(
        F.upper(F.btrim(raw_code, F.lit(WHITE_SPACE))),
        _CYRILLIC_LOOK_ALIKES,
        _LATIN_LETTERS,
    )


def count_code_spellings(loads: DataFrame) -> DataFrame:
    """Count rows per raw spelling in each code column and map each spelling to its known `code`, if any."""
    spelling_counts = (
        loads.unpivot([], list(KNOWN_CODES), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    normalized = normalize_code(F.col("spelling"))
    matches = [
        F.when((F.col("column_name") == name) & normalized.isin(*codes), normalized)
        for name, codes in KNOWN_CODES.items()
    ]
    return spelling_counts.select(
        "column_name", "spelling", F.coalesce(*matches).alias("code"), "row_count"
    )
