"""Parse JSON payloads with Spark's built-in parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from stowline.schemas import BOOLEAN, TEXT, columns

# Extra field where Spark stores the raw text of a payload it could not fully parse.
CORRUPT_RECORD_COLUMN = "_flawed_text"

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Matches a JSON string (content in group 1) or a JSON number (group 2).
_SCALAR_TOKEN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_STRING_OR_HUGE_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(?<![\d.eE+-])(-?\d[\d.eE+-]{999,}+)'
# Matches a tagged string (opening quote in group 1, remainder in group 2) or a tagged number (group 3).
_TAGGED_TOKEN = r'("):((?:[^"\\]++|\\.)*+")|"([^":]++):"'
_LOSSY_FRACTION = r"\.\d++E|[\d.]{17}"


def decode(payload: Column) -> Column:
    """Decode a UTF-8 payload to a string."""
    return payload.cast("string")


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into `schema` plus `CORRUPT_RECORD_COLUMN`, which is set on a type mismatch or malformed JSON."""
    return F.from_json(
        text, columns(schema, **{CORRUPT_RECORD_COLUMN: TEXT}), _STRICT_JSON
    )


def is_json_object(text: Column) -> Column:
    """Return whether `text` is a JSON object (never null). Checks syntax only, without building values."""
    valid_result = F.struct(F.lit(None).cast(TEXT).alias(CORRUPT_RECORD_COLUMN))
    return parse_object(text, columns()).eqNullSafe(valid_result)


def is_strict_json_object(text: Column) -> Column:
    """Like `is_json_object`, but reject trailing content, which Spark's parser ignores."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit('{"text":' + prefix), text, F.lit(suffix + ',"_end":true}')
        )
        return parse_object(wrapped, columns(_end=BOOLEAN))["_end"].eqNullSafe(True)

    # Trailing content could parse as extra object members or as extra array elements, but not as both.
    return (
        is_json_object(text)
        & parses_when_wrapped("", "")
        & parses_when_wrapped("[", "]")
    )


def quote_huge_numbers(text: Column) -> Column:
    """Quote numbers that exceed the length limit of Spark's parser and would otherwise fail the whole payload."""
    return F.regexp_replace(text, _STRING_OR_HUGE_NUMBER, '"$1$2"')


def may_be_rounded(value: Column) -> Column:
    """Return whether a parsed value may be, or contain, a JSON decimal that lost precision as a double."""
    return value.contains(".") & value.rlike(_LOSSY_FRACTION) | value.contains(
        "Infinity"
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to string values; return null for any other input."""
    return F.from_json(text, MapType(TEXT, TEXT), _STRICT_JSON)


def parse_tagged_map(text: Column) -> Column:
    """Like `parse_json_map`, but preserve JSON types and exact digits. `text` must be a valid JSON object.

    Spark parses "12" and 12 to the same string and converts decimals through a double. To avoid this,
    scalars are tagged before parsing: the string `"abc"` becomes `":abc"` and the number `12.0` becomes `"12.0:"`.
    Read the resulting keys and values with `json_type`, `string_value` and `number_literal`.
    """
    return parse_json_map(F.regexp_replace(text, _SCALAR_TOKEN, '"$2:$1"'))


def parse_tagged_array(tagged: Column) -> Column:
    """Parse a tagged array into its tagged elements; wrap any other value in a single-element array."""
    elements = F.from_json(tagged, ArrayType(TEXT), _STRICT_JSON)
    return F.when(tagged.startswith("["), elements).otherwise(F.array(tagged))


def json_type(tagged: Column) -> Column:
    """Return a tagged value's JSON type: 'null', 'string', 'number', 'array', 'object' or 'boolean'."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(":"), "string")
        .when(tagged.endswith(":"), "number")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .otherwise("boolean")
    )


def string_value(tagged: Column) -> Column:
    """Return the unescaped content of a JSON string, or null for other types."""
    return F.when(tagged.startswith(":"), F.substr(tagged, F.lit(2)))


def number_literal(tagged: Column) -> Column:
    """Return a JSON number exactly as written, or null for other types."""
    return F.when(json_type(tagged) == "number", F.substring_index(tagged, ":", 1))


def untag_value(tagged: Column) -> Column:
    """Return the content of a JSON string, or any other value as compact JSON with numbers exactly as written."""
    untagged_json = F.regexp_replace(tagged, _TAGGED_TOKEN, "$1$2$3")
    return F.coalesce(string_value(tagged), number_literal(tagged), untagged_json)
