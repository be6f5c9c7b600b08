"""Tests comparing the approximate queries with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from stowline.queries import estimates
from stowline.queries.live import approx_hot_products
from tests.support import sql_rows

pytestmark = pytest.mark.parametrize("folder", ["medium", "odd", "empty"])


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_daily_distinct_counts_are_within_five_percent(spark, data_dirs, folder):
    exact_rows = sql_rows(
        data_dirs[folder],
        """-- uses: item_events
        SELECT msg_time::DATE, count(*), count(DISTINCT shk_id), count(DISTINCT nm_id), count(DISTINCT employee_id)
        FROM item_events GROUP BY 1 ORDER BY 1""",
    )
    approx_rows = sorted(
        estimates.approx_distinct_intake(spark, data_dirs[folder]).collect()
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for row, exact_row in zip(approx_rows, exact_rows):
        for estimate, count in zip(row[2:], exact_row[2:], strict=True):
            assert_close_count(estimate, count)


def test_rolling_distinct_counts_are_within_five_percent(spark, data_dirs, folder):
    products = defaultdict(set)
    for warehouse, day, product in sql_rows(
        data_dirs[folder], "SELECT wh_id, msg_time::DATE, nm_id FROM item_archive"
    ):
        if warehouse is not None and product is not None:
            products[warehouse, day].add(product)

    rows = estimates.approx_rolling_products(spark, data_dirs[folder]).collect()
    assert sorted(row[:2] for row in rows) == sorted(products)
    for row in rows:
        products_by_age = {
            (row.msg_date - day).days: ids
            for (wh_id, day), ids in products.items()
            if wh_id == row.wh_id
        }
        daily_sets_7d = [ids for age, ids in products_by_age.items() if 0 <= age < 7]
        daily_sets_to_date = [ids for age, ids in products_by_age.items() if age >= 0]
        assert row.days_covered == len(daily_sets_7d)
        assert_close_count(row.est_products_7d, len(set().union(*daily_sets_7d)))
        assert_close_count(
            row.est_products_to_date, len(set().union(*daily_sets_to_date))
        )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dirs, folder):
    warehouse_lags = sql_rows(
        data_dirs[folder],
        """-- uses: timed_archive
        SELECT wh_id, list_sort(list((epoch_us(msg_time) - epoch_us(event_utc)) / 1e6))
        FROM timed_archive WHERE wh_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    rows = sorted(estimates.approx_lag_quantiles(spark, data_dirs[folder]).collect())
    assert [row[:2] for row in rows] == [
        (warehouse, len(lags)) for warehouse, lags in warehouse_lags
    ]
    for row, (_, lags) in zip(rows, warehouse_lags):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags) + 1), len(lags))
            assert lags[min_rank - 1] - 0.001 <= estimate <= lags[max_rank - 1] + 0.001


def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, data_dirs, folder
):
    keys = sql_rows(
        data_dirs[folder],
        "-- uses: item_events\nSELECT coalesce(nm_id, 0) FROM item_events",
    )
    stored_counts = dict(
        sql_rows(
            data_dirs[folder], "SELECT nm_id, count(*) FROM product_volumes GROUP BY 1"
        )
    )
    required_keys = stored_counts.keys() & {key for (key,) in keys}

    filtered_counts = dict(
        estimates.approx_volume_prefilter(spark, data_dirs[folder]).collect()
    )
    assert required_keys <= filtered_counts.keys()
    assert filtered_counts.items() <= stored_counts.items()
    assert (
        len(filtered_counts) - len(required_keys)
        <= 0.02 * (len(stored_counts) - len(required_keys)) + 5
    )


def test_all_hot_products_are_found_with_counts_within_tolerance(
    spark, data_dirs, folder
):
    product_rows = sql_rows(
        data_dirs[folder],
        "-- uses: item_events\nSELECT nm_id FROM item_events WHERE nm_id IS NOT NULL",
    )
    exact_counts = Counter(product for (product,) in product_rows)
    total = len(product_rows)

    rows = approx_hot_products(spark, data_dirs[folder]).collect()
    assert {
        product for product, count in exact_counts.items() if count > 0.002 * total
    } <= {row.nm_id for row in rows}
    for row in rows:
        assert row.total_messages == total
        assert exact_counts[row.nm_id] >= 0.001 * total
        assert abs(row.est_messages - exact_counts[row.nm_id]) <= 0.001 * total
