"""Tests for payload parsing and schema conformance. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.functions import payloads
from stowline.operators.conform import (
    TargetColumn,
    get_accepted_rows,
    conform,
    fill_defaults,
    get_rejected_rows,
    waive_violations,
)
from stowline.operators.parsing import parse_messages
from stowline.plans.items import STAGED_COLUMNS, clean_messages
from stowline.schemas import BOOLEAN, LONG, TEXT, columns
from tests.support import (
    make_df,
    make_load_row,
    make_messages_df,
    collect_sorted_tuples,
    values,
)

FIELDS = columns(a=LONG, b=BOOLEAN, c=TEXT)


def collect_parsed_payloads(spark, raw_payloads):
    """Parse the payloads and return a (readable, mistyped, a, b, c) tuple for each, in offset order."""
    parsed_df = parse_messages(make_messages_df(spark, raw_payloads), FIELDS)
    return [
        row[1:]
        for row in collect_sorted_tuples(
            parsed_df, "msg_offset", "readable", "mistyped", *FIELDS.names
        )
    ]


def test_fields_match_by_exact_top_level_name(spark):
    cases = {
        '{"a":1,"z":2}': (1, None, None),
        ' {\n"c":" \\u0416 ", "b":false}': (None, False, " Ж "),
        "{}": (None, None, None),
        '{"A":1,"z":{"a":2},"b":null}': (None, None, None),
        '{"a":9007199254740993}': (9007199254740993, None, None),
        '{"a":-9223372036854775808}': (-(2**63), None, None),
        '{"c":{"x": [1, 2]}}': (None, None, '{"x":[1,2]}'),
        '{"c":12,"_flawed_text":"x"}': (None, None, "12"),
    }
    assert collect_parsed_payloads(spark, cases) == [
        (True, False, *fields) for fields in cases.values()
    ]


def test_string_field_preserves_numeric_literals(spark):
    literals = [
        "4607001234567.0",
        "1e400",
        '{"x:":[9007199254740993.5,"1.5:","a\\"b"],"":null}',
    ]
    raw_payloads = [f'{{"a":1,"c": {literal}}}' for literal in literals] + [
        '{"c":"1.0E5 Infinity"}'
    ]
    expected = [(True, False, 1, None, literal) for literal in literals] + [
        (True, False, None, None, "1.0E5 Infinity")
    ]
    assert collect_parsed_payloads(spark, raw_payloads) == expected


def test_number_over_1000_digits_nulls_only_its_field(spark):
    digits = "7" * 1200
    raw_payloads = [
        f'{{"a":{digits},"b":true,"c":"k"}}',
        f'{{"a":1,"c":{digits}}}',
        f'{{"a":{digits},',
    ]
    expected = [
        (True, True, None, True, "k"),
        (True, False, 1, None, digits),
        (False, False, None, None, None),
    ]
    assert collect_parsed_payloads(spark, raw_payloads) == expected


def test_type_mismatch_nulls_only_affected_field(spark):
    members = [
        '"a":"12"',
        '"a":""',
        '"a":12.0',
        '"a":9223372036854775808',
        '"a":{"c":"x"}',
        '"a":[1]',
        '"b":1',
    ]
    raw_payloads = [
        text
        for member in members
        for text in (f'{{{member},"c":"k"}}', f'{{"c":"k",{member}}}')
    ]
    assert collect_parsed_payloads(spark, raw_payloads) == [
        (True, True, None, None, "k")
    ] * len(raw_payloads)


def test_unparseable_payload_yields_row_of_nulls(spark):
    raw_payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a":1}]',
        "ping",
        '{"a":1,"c":',
        '{"b":1,"a":1',
        b"\xff\xfe",
    ]
    assert collect_parsed_payloads(spark, raw_payloads) == [
        (False, False, None, None, None)
    ] * len(raw_payloads)


JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    str: "string",
    list: "array",
    dict: "object",
}
TEXTS = st.text(alphabet=':"\\{[1 \nЖ📦$', max_size=6)
SCALARS = st.none() | st.booleans() | st.integers() | TEXTS


@given(
    st.dictionaries(
        TEXTS,
        SCALARS | st.lists(SCALARS) | st.dictionaries(TEXTS, SCALARS),
        min_size=25,
    )
)
def test_tagged_map_preserves_keys_types_and_exact_values(spark, payload):
    payload = payload | {"long": '\\"' * 50_000}
    json_df = make_df(spark, [(json.dumps(payload),)], "text string")
    tagged_df = json_df.select(F.explode(payloads.parse_tagged_map(F.col("text"))))
    key_col = payloads.string_value(F.col("key"))
    value_col = F.col("value")
    actual_df = tagged_df.select(
        key_col,
        payloads.json_type(value_col),
        payloads.string_value(value_col),
        payloads.number_literal(value_col),
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        key: (
            JSON_TYPES[type(value)],
            value if type(value) is str else None,
            str(value) if type(value) is int else None,
        )
        for key, value in payload.items()
    }


def test_fills_defaults_and_casts_booleans_to_integers(spark):
    raw_payloads = [
        None,
        {
            "has_excise": True,
            "is_surplus": False,
            "barcode": " 007",
            "dt": "2024-03-01",
            "wbsticker_id": 5,
        },
    ]
    accepted_df = (
        get_accepted_rows(clean_messages(make_messages_df(spark, raw_payloads)))
        .orderBy("msg_offset")
        .select(*STAGED_COLUMNS)
    )
    expected = [
        make_load_row(),
        make_load_row(has_excise=1, barcode=" 007", dt=datetime(2024, 3, 1, 3)),
    ]
    assert accepted_df.collect() == [
        tuple(row[name] for name in STAGED_COLUMNS) for row in expected
    ]


def test_accepts_boundary_values_and_rejects_out_of_range_values(spark):
    raw_payloads = [
        {
            "shk_id": 2**63 - 1,
            "supplier_id": 2**32 - 1,
            "supplier_box_id": -1,
            "wh_id": -1,
        },
        {"supplier_id": 2**32},
        {"shk_id": -1, "dt": "soon", "expire_dt": ""},
    ]
    cleaned_df = clean_messages(make_messages_df(spark, raw_payloads))
    assert values(get_accepted_rows(cleaned_df), "msg_offset") == [0]
    assert values(get_rejected_rows(cleaned_df), "rejection") == [
        "invalid shk_id,dt,expire_dt",
        "invalid supplier_id",
    ]

    waived_df = waive_violations(cleaned_df, ["supplier_id", "dt"])
    assert collect_sorted_tuples(
        get_accepted_rows(waived_df), "msg_offset", "supplier_id"
    ) == [(0, 2**32 - 1), (1, 0)]
    assert values(get_rejected_rows(waived_df), "rejection") == [
        "invalid shk_id,expire_dt"
    ]


def test_raises_on_missing_column_or_type_without_default(spark):
    df = make_df(spark, [], "a long, raw binary")
    with pytest.raises(ValueError, match="Missing columns: b"):
        conform(df, [TargetColumn("a", LONG), TargetColumn("b", LONG)])
    with pytest.raises(TypeError, match="no default for raw"):
        fill_defaults(df, ["raw"])
