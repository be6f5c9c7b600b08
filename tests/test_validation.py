"""Tests for fault detection, value recovery and field profiling.

Expected results are computed by hand. All invalid payloads are synthetic.
"""

import pytest

from stowline.plans import codes, validation
from stowline.plans.items import clean_messages
from stowline.schemas import ITEM_EVENT, ITEM_LOAD
from tests.support import (
    make_df,
    make_load_row,
    make_messages_df,
    collect_sorted_tuples,
)

VALID_PAYLOAD = {"shk_id": 1, "dt": "2024-03-01"}
ADVERSARIAL_PAYLOADS = [
    '{"shk_id":1,"shk_id":"2","x":1,"x":2}',
    "{'shk_id':1}",
    '{"shk_id":"1","x":1} "trailing 2',
    b'{"shk_id":"1","barcode":"\xff\xc0","\xfe":1}',
    '{"shk_id":"1","dt":"\\ud800","\\udc00":1}',
    '{"shk_id":NaN}',
    '{"shk_id":' + "9" * 5000 + "}",
    '{"x":' + "[" * 5000 + "]" * 5000 + "}",
    '{"shk_id":"1","x":"' + "\\n" * 200_000 + '"}',
    "\ufeff{}",
]


def test_reports_only_first_fault_per_field(spark):
    cases = [
        (VALID_PAYLOAD | {"unknown": 1}, []),
        (None, [("", "no_payload")]),
        ("[]", [("", "malformed")]),
        ({}, [("shk_id", "missing"), ("dt", "missing")]),
        ({"shk_id": "1", "dt": 5}, [("shk_id", "mistyped"), ("dt", "invalid_time")]),
        (
            VALID_PAYLOAD | {"is_stock": 1, "tare": -1, "wh_id": -1},
            [("is_stock", "mistyped"), ("tare", "out_of_range")],
        ),
    ]
    validated_df = validation.with_faults(
        make_messages_df(spark, [payload for payload, _ in cases])
    )
    assert [
        faults
        for _, faults in collect_sorted_tuples(validated_df, "msg_offset", "faults")
    ] == [faults for _, faults in cases]


def test_recovers_only_unambiguous_values(spark):
    cases = {
        '{"nm_id":"-007"}': (-7, None),
        '{"nm_id":9007199254740993.00}': (9007199254740993, None),
        '{"nm_id":" 7"}': (None, None),
        '{"nm_id":7e0}': (None, None),
        '{"nm_id":"9223372036854775808"}': (None, None),
        '{"is_stock":0}': (None, False),
        '{"is_stock":"true"}': (None, True),
        '{"is_stock":"1"}': (None, None),
    }
    assert [
        row[3:]
        for row in collect_sorted_tuples(
            validation.recovered_fields(make_messages_df(spark, cases))
        )
    ] == list(cases.values())


def test_profile_distinguishes_absent_null_mistyped_and_populated_fields(spark):
    payloads = [
        {},
        {"NM_ID": 1},
        {"nm_id": None},
        {"nm_id": "2"},
        {"nm_id": 1},
        {"nm_id": 1},
        {"nm_id": 0},
        "unreadable",
    ]
    profile_df = validation.profile_fields(make_messages_df(spark, payloads))
    assert collect_sorted_tuples(profile_df.filter("field_name = 'nm_id'")) == [
        ("nm_id", 2, 1, 1, 3, 2)
    ]


def test_profile_includes_duplicate_messages_and_counts_distinct_values_of_every_type(
    spark,
):
    payloads = [
        {
            "shk_id": 2**53,
            "nm_id": 0,
            "is_stock": False,
            "barcode": "",
            "correction_dt": "é",
        },
        {
            "shk_id": 2**53 + 1,
            "nm_id": None,
            "is_stock": True,
            "barcode": "7",
            "correction_dt": "e\u0301",
        },
        {
            "shk_id": -(2**63),
            "nm_id": 2**63,
            "is_stock": 1,
            "barcode": 7,
            "correction_dt": "É",
        },
        '{"shk_id":0,"nm_id":-0,"is_stock":null,"barcode":"07","correction_dt":"\\u00e9"}',
        '{"\\u0073hk_id":null,"x":{"nm_id":null},"barcode":null}',
        None,
        "",
    ]
    messages_df = make_messages_df(spark, payloads)
    assert {
        name: counts
        for name, *counts in collect_sorted_tuples(
            validation.profile_fields(messages_df.union(messages_df))
        )
    } == {
        **dict.fromkeys(ITEM_EVENT.names, [10, 0, 0, 0, 0]),
        "shk_id": [0, 2, 0, 8, 4],
        "nm_id": [2, 2, 2, 4, 1],
        "is_stock": [2, 2, 2, 4, 2],
        "barcode": [0, 2, 0, 8, 3],
        "correction_dt": [2, 0, 0, 8, 3],
    }


@pytest.mark.parametrize("sent", [[], [None, "", "[]"]])
def test_profile_is_all_zeros_without_parseable_messages(spark, sent):
    profile_df = validation.profile_fields(make_messages_df(spark, sent))
    assert collect_sorted_tuples(profile_df) == [
        (name, 0, 0, 0, 0, 0) for name in sorted(ITEM_EVENT.names)
    ]


def test_rejected_message_is_counted_under_each_invalid_field(spark):
    counts_df = validation.count_rejections(
        make_messages_df(spark, [VALID_PAYLOAD, {"tare": -1}, {"tare": -1, "dt": ""}])
    )
    assert collect_sorted_tuples(
        counts_df, "field_name", "messages", "sole_reason"
    ) == [("dt", 1, 0), ("tare", 2, 1)]


def test_noncanonical_codes_are_recognised_only_in_their_own_column(spark):
    # The first state_id contains a Cyrillic letter.
    load_rows = [
        make_load_row(state_id="nеw ", tare_type="NEW"),
        make_load_row(state_id="", tare_type="\tbox"),
    ]
    spellings_df = codes.count_code_spellings(make_df(spark, load_rows, ITEM_LOAD))
    assert dict(collect_sorted_tuples(spellings_df, "spelling", "code")) == {
        "nеw ": "NEW",
        "NEW": None,
        "": None,
        "\tbox": "BOX",
    }


@pytest.mark.parametrize(
    "plan",
    [
        clean_messages,
        validation.with_faults,
        validation.recovered_fields,
        validation.profile_fields,
        validation.undeclared_members,
    ],
)
def test_adversarial_payloads_do_not_fail_job(spark, plan):
    assert plan(make_messages_df(spark, ADVERSARIAL_PAYLOADS)).collect()
