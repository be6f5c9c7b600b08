"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed payloads and strings.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import make_load_row, record, write_data_folder

HOT_ITEM, HOT_PRODUCT = 7, 70

# Covers New York's DST gap, the seconds around a batch boundary, and both sides of the Unix epoch.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 3, 23, 59, 59, 999999),
    datetime(2024, 3, 4),
    datetime(2024, 2, 29, 23, 55),
    datetime(1969, 12, 31, 23, 59, 58, 500000),
]
EVENT_TIMES = [
    "2024-03-10T02:30:00",
    "2024-03-09T23:30:00.9999999Z",
    "2024-03-10T02:30:00+03:00",
    "2024-03-01 10:00-0530",
    "20240301T100000+1800",
    "2024-03-01",
    "1969-12-31T20:59:59.5Z",
    "1969-12-31T21:00:00Z",
    "0001-01-01T00:00Z",
    "1582-10-10T10:00:00Z",
    "9999-12-31T23:59:59-18:00",
]
INVALID_EVENT_TIMES = [
    "",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00",
    "10:00:00",
    "2024-03-01T10:00:00+18:01",
    "2024-03-01Z",
]
EXPIRIES = [
    "2270-01-01T00:00:00Z",
    "2024-03-20",
    "2025-06-30T23:59:59-05:00",
    "9999-12-31",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"[]",
    b"null",
    b"ping",
    b'[{"shk_id":1}]',
    b"\x01\xff\xfe",
    b'{"shk_id":3,"ext_ids":{"a":',
]
MISTYPED_FIELDS = [
    '"shk_id":"12"',
    '"nm_id":"-0070"',
    '"invdet_id":9100000300006407.00',
    '"chrt_id":12.5',
    '"gi_id":1e3',
    '"imei":9223372036854775808',
    '"box_id":" 5"',
    '"tare":[1,{"shk_id":5}]',
    '"has_excise":1',
    '"is_stock":"false"',
    '"is_surplus":"TRUE"',
    '"is_podsort":1.0',
    '"is_stock":""',
    '"wh_id":"99999999999999999999"',
]
UNDECLARED_FIELDS = [
    {"NM_ID": 1},
    {"src.app": "7"},
    {" dt": None},
    {"вес": 1.5},
    {"tags": ["a"]},
    {"scanner": {"x": 1}},
    {"": True},
]
NOTES = [
    "",
    "no data",
    "[]",
    '{"order":"R1',
    '{"order":" R1:","marks":["a","a",7,-7,1.0,null,true,["b"],{"c":1}],"Order":"[1]"}',
    '{"big":123456789012345678901234567890,"quote":"a\\"b\\\\","ключ":"📦"}',
    '{"prev_shk":"3"}',
    '{"prev_shk":4.0}',
    '{"prev_shk":-1}',
    '{"prev_shk":2} and more',
    '{"prev_shk":2}}',
    '{"order":"A","prev_shk":9},"x":1',
    ' {"prev\\u005fshk":2000} ',
]
STATES = ["NEW", "new", " NEW", "", "РUT", "PUT"]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the six tables and return the folder path."""
    rng = random.Random(seed)
    return write_data_folder(
        folder,
        item_topic=_random_topic_records(rng, lambda: _random_item_payload(rng)),
        pair_topic=_random_topic_records(rng, lambda: _random_pair_payload(rng)),
        item_archive=_with_duplicates(
            rng,
            [
                row | _random_event(rng)
                for row in _random_topic_records(rng, lambda: None, weeks_earlier=11)
            ],
        ),
        item_loads=_with_duplicates(
            rng, [_load(rng) for _ in range(300)] + [make_load_row()] * 20
        ),
        product_volumes=_with_duplicates(
            rng, [_random_volume_version(rng) for _ in range(120)]
        ),
        volume_updates=_with_duplicates(
            rng, [_random_volume_update(rng) for _ in range(60)]
        ),
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 10
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return BASE_TIMESTAMPS[0]
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice([0, 1, 599, 600, 601, 1200, 1801, 3601, 86401])
    )


def _random_skewed_id(
    rng: random.Random, hot_key: int, upper_bound: int, edge_case_ids: tuple = (None, 0)
) -> int | None:
    return rng.choices(
        [hot_key, rng.randrange(1, upper_bound), rng.choice(edge_case_ids)], [3, 6, 1]
    )[0]


def _random_topic_records(
    rng: random.Random, make_payload, weeks_earlier: int = 0
) -> list[dict]:
    offsets = {0: 2**16 - 40, 1: 0, 5: 2**40}
    rows = []
    for _ in range(300):
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choices([1, 2, 2**17], [20, 2, 1])[0]
        value = (
            rng.choice(rows)["msg_value"]
            if rows and rng.random() < 0.1
            else make_payload()
        )
        key = None if partition == 5 else rng.choice([None, b"", b"\xff", b"7"])
        rows.append(
            record(
                offsets[partition],
                value,
                partition,
                _random_timestamp(rng) - timedelta(weeks=weeks_earlier),
                key,
            )
        )
    rng.shuffle(rows)
    return rows


def _random_event(rng: random.Random) -> dict:
    event = {
        "shk_id": _random_skewed_id(rng, HOT_ITEM, 60),
        "chrt_id": _random_skewed_id(rng, 700, 20),
        "nm_id": _random_skewed_id(rng, HOT_PRODUCT, 40),
        "dt": rng.choice([*EVENT_TIMES, None]),
        "correction_dt": rng.choice([None, None, "pending", *EVENT_TIMES[:3]]),
        "expire_dt": rng.choice(EXPIRIES),
        "barcode": rng.choice([None, "007", ""]),
        "state_id": rng.choice([*STATES, None]),
        "office_id": _random_skewed_id(rng, 71, 3),
        "wh_id": _random_skewed_id(rng, 501, 4),
        "place_id": _random_skewed_id(rng, 9, 9),
        "supplier_id": _random_skewed_id(rng, 2**32 - 1, 5),
        "invdet_id": 2**53 + rng.randrange(3),
        "supplier_box_id": rng.choice([-5, None]),
        "has_excise": rng.choice([True, False, None]),
        "is_surplus": rng.choice([True, False, None]),
        "ext_ids": rng.choice([None, *NOTES]),
    }
    if event["shk_id"] != HOT_ITEM:
        event[rng.choice(["wbsticker_id", "imei", "serial_number"])] = rng.randrange(
            -2, 90
        )
    if rng.random() < 0.1:
        invalid_time_fields = [
            {"dt": rng.choice(INVALID_EVENT_TIMES)},
            {"expire_dt": "2025-6-3"},
        ]
        event |= rng.choice(
            [*invalid_time_fields, {"supplier_id": 2**32}, {"shk_id": -1, "tare": -1}]
        )
    return event


def _random_item_payload(rng: random.Random) -> str | bytes | None:
    event, draw = _random_event(rng), rng.random()
    if draw < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    if draw < 0.3:
        mistyped_field = rng.choice(MISTYPED_FIELDS)
        event.pop(mistyped_field.split('"')[1], None)
        return "{" + mistyped_field + "," + json.dumps(event)[1:]
    if draw < 0.45:
        event |= rng.choice(UNDECLARED_FIELDS) | {
            "barcode": 7,
            "ext_ids": {"marks": ["Ж", 1]},
        }
    return json.dumps(
        event, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_pair_payload(rng: random.Random) -> dict | bytes | None:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    edge_case_ids = (None, 0, -1, "7", 7.0, 2**63)
    return {
        "shk_id": _random_skewed_id(rng, HOT_ITEM, 90, edge_case_ids),
        "chrt_id": _random_skewed_id(rng, 700, 400, edge_case_ids),
    }


def _load(rng: random.Random) -> dict:
    item = _random_skewed_id(rng, HOT_ITEM, 90, (0,))
    relabel_json = json.dumps(
        {"prev_shk": rng.choice([item + 1, item + 1, item + 1, item, 1000 + item])}
    )
    other_id_columns = (
        "chrt_id",
        "employee_id",
        "place_id",
        "tare",
        "gi_id",
        "supplier_id",
    )
    return make_load_row(
        **{name: _random_skewed_id(rng, 3, 9, (0,)) for name in other_id_columns},
        shk_id=item,
        nm_id=_random_skewed_id(rng, HOT_PRODUCT, 40, (0,)),
        invdet_id=rng.choice([0, 2**53, 2**53 + 1]),
        dt=rng.choices(
            [_random_timestamp(rng).replace(microsecond=0), datetime(1970, 1, 1)],
            [9, 1],
        )[0],
        expire_dt=rng.choice(
            [
                datetime(1970, 1, 1),
                datetime(2260, 1, 1),
                datetime(2024, 3, 9),
                datetime(2024, 4, 9),
            ]
        ),
        barcode=rng.choice(
            ["", " ", "007", "\t007\r\n", "7", "\u00a0007", f"only-{item}"]
        ),
        state_id=rng.choice(STATES),
        tare_type=rng.choice(["", "", "BOX", "box", "КОР"]),
        has_excise=rng.randrange(2),
        is_surplus=rng.randrange(2),
        ext_ids=rng.choice([relabel_json, rng.choice(NOTES)]),
        volume_sm=rng.choice([0.0, 0.0, 1.5, 250.0, -1.0]),
        entry="manual_import",
    )


def _random_volume_version(rng: random.Random) -> tuple:
    version = _random_timestamp(rng).replace(microsecond=0) - timedelta(
        hours=rng.choice([0, 3, 24])
    )
    return (
        _random_skewed_id(rng, HOT_PRODUCT, 25, (0,)),
        rng.choice([None, 0.0, -1.0, 5.0, 5.0, 5.0, 6.0, 0.005, 5000.0]),
        version,
    )


def _random_volume_update(rng: random.Random) -> tuple:
    product, volume, version = _random_volume_version(rng)
    return (
        rng.choice([product, product, product + 10, None]),
        volume,
        rng.choices([version, None], [9, 1])[0],
    )
