"""Row-level tests for synthetic feed generation and fault injection."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallylake.faults import queries
from tallylake.faults.drill import DrillFailed, run_drill
from tallylake.faults.synthesis import (
    SCENARIO_WEIGHTS,
    STATUS_WEIGHTS,
    build_feeds_from_export,
    plan_test_feed,
)
from tallylake.feeds import (
    APPROVED,
    ARRIVAL_TIME,
    ARRIVAL_DATE,
    CANCELLED,
    EXTRA_INFO,
    ITEM,
    PURCHASE,
    REFUNDED,
    STARTED,
)
from tallylake.periods import REPORTING_PERIOD
from tallylake.plans.silver import LATEST_ARRIVAL_POLICY, build_silver, current
from tallylake.quality import audits, checks
from tallylake.sources.csv_feeds import read_csv_bronze
from tallylake.sources.tables import (
    read_bronze,
    read_export,
    read_feed,
    read_producer_ranges,
)
from tests.compare import assert_rows_equal


def collect_records(df):
    return df.toArrow().to_pylist()


def key_of(row, feed=PURCHASE):
    return tuple(row[name] for name in feed.key)


def group_by_key(rows, feed=PURCHASE):
    groups = defaultdict(list)
    for row in rows:
        groups[key_of(row, feed)].append(row)
    return groups


def count_row_occurrences(rows):
    return Counter(tuple(row.items()) for row in rows)


def with_arrival_time(row, arrival_time):
    return row | {ARRIVAL_TIME: arrival_time, ARRIVAL_DATE: arrival_time.date()}


def assert_count_close(count, expected):
    assert abs(count - expected) <= 4 * math.sqrt(expected)


def test_statuses_and_scenarios_are_sampled_independently_by_weight(spark, large_dir):
    rows = queries.assign_weighted(spark, large_dir).collect()
    pair_counts = Counter((row.drawn_status, row.scenario) for row in rows)
    assert len(pair_counts) == len(STATUS_WEIGHTS) * len(SCENARIO_WEIGHTS)
    for (status, scenario), count in pair_counts.items():
        assert_count_close(
            count,
            len(rows) * STATUS_WEIGHTS[status] * SCENARIO_WEIGHTS[scenario] / 100**2,
        )
    for row in rows:
        assert bool(row.drawn_release_date) == bool(
            row.order_date and row.drawn_status in (APPROVED, REFUNDED)
        )
    assert {
        (row.drawn_release_date - row.order_date).days
        for row in rows
        if row.drawn_release_date
    } == set(range(6))


def test_sampling_depends_on_seed_but_not_on_other_rows(spark, messy_dir):
    export_df = read_export(spark, messy_dir)
    plan_rows = set(plan_test_feed(export_df).collect())
    assert (
        set(
            plan_test_feed(
                export_df.where("purchase_id > 500").repartition(5)
            ).collect()
        )
        < plan_rows
    )
    assert set(plan_test_feed(export_df, seed=1).collect()) != plan_rows


def test_events_follow_lifecycle_transitions_to_final_status(spark, messy, messy_dir):
    transitions = {
        APPROVED: [APPROVED],
        CANCELLED: [CANCELLED],
        REFUNDED: [APPROVED, REFUNDED],
    }
    events_by_key = group_by_key(
        collect_records(queries.expand_lifecycle(spark, messy_dir).orderBy("event_no"))
    )
    dated_purchases = [row for row in messy["purchase_export"] if row["order_date"]]
    assert len(events_by_key) == len(dated_purchases)
    event_intervals, expected_feed_rows = set(), []
    for row in dated_purchases:
        key = row["purchase_id"], int(row["order_date"].strftime("%Y%m"))
        events, quantity, price = (
            events_by_key[key],
            row["item_quantity"],
            row["purchase_value"],
        )
        expected_steps = [
            (STARTED, None),
            *(
                (status, row["release_date"])
                for status in transitions.get(row["purchase_status"], [])
            ),
        ]
        assert [
            (event["purchase_status"], event["release_date"]) for event in events
        ] == expected_steps
        assert [event["event_no"] for event in events] == list(
            range(1, len(expected_steps) + 1)
        )
        expected_total = None if None in (quantity, price) else quantity * price
        assert all(event["purchase_total_value"] == expected_total for event in events)
        assert all(
            event
            == with_arrival_time(
                event, event[ARRIVAL_TIME].replace(second=0, microsecond=0)
            )
            for event in events
        )
        arrival_times = [event[ARRIVAL_TIME] for event in events]
        assert arrival_times[0].date() == row["order_date"]
        event_intervals.update(
            later - earlier
            for earlier, later in zip(arrival_times, arrival_times[1:], strict=False)
        )
        expected_feed_rows.append(
            (
                ITEM.name,
                *key,
                row["product_id"],
                quantity,
                price,
                None,
                arrival_times[0],
                row["order_date"],
            )
        )
        expected_feed_rows.append(
            (
                EXTRA_INFO.name,
                *key,
                None,
                None,
                None,
                row["subsidiary"],
                arrival_times[0],
                row["order_date"],
            )
        )
    assert event_intervals == {timedelta(minutes=minutes) for minutes in range(1, 21)}
    assert_rows_equal(queries.split_feeds(spark, messy_dir), expected_feed_rows)


def test_synthetic_feeds_match_bronze_schemas_and_pass_consistency_checks(
    spark, messy_dir
):
    producer_ranges = read_producer_ranges(spark, messy_dir)
    bronze = build_feeds_from_export(read_export(spark, messy_dir), producer_ranges)
    assert all(
        df.schema.simpleString() == feed.schema.simpleString()
        for feed, df in bronze.by_feed()
    )
    assert checks.find_dangling_keys(bronze).isEmpty()
    assert checks.find_total_mismatches(bronze).isEmpty()
    assert (
        checks.find_producer_mismatches(bronze, producer_ranges)
        .where(F.col("problem") == "wrong_producer")
        .isEmpty()
    )


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_inject_duplicates_doubles_rows_of_sampled_keys_without_changing_silver(
    spark, messy, messy_dir, tmp_path, share
):
    report = queries.inject_duplicates(
        spark, messy_dir, share, output_dir=str(tmp_path)
    ).collect()
    sampled_keys = {
        row[1:3]
        for row in report
        if row.feed == PURCHASE.name and row.rows_after > row.rows_before
    }
    non_null_keys = {
        key for key in group_by_key(messy[PURCHASE.name]) if None not in key
    }
    assert sampled_keys <= non_null_keys
    assert_count_close(len(sampled_keys), share * len(non_null_keys))
    foreign_keys = [
        key_of(row, ITEM) for row in messy[PURCHASE.name] if key_of(row) in sampled_keys
    ]
    item_keys = {key for key in foreign_keys if None not in key}

    faulted_bronze = read_bronze(spark, str(tmp_path))
    expected = []
    for feed, df in faulted_bronze.by_feed():
        original_rows, duplicated_keys = messy[feed.name], (
            item_keys if feed is ITEM else sampled_keys
        )
        assert count_row_occurrences(collect_records(df)) == count_row_occurrences(
            original_rows
            + [row for row in original_rows if key_of(row, feed) in duplicated_keys]
        )
        for key, group in group_by_key(original_rows, feed).items():
            expected.append(
                (
                    feed.name,
                    *key,
                    len(group),
                    len(group) * (2 if key in duplicated_keys else 1),
                )
            )
    assert_rows_equal(report, expected)
    assert_rows_equal(
        build_silver(faulted_bronze), build_silver(read_bronze(spark, messy_dir))
    )


def test_inject_corrections_appends_one_purchase_and_one_item_version(
    spark, messy, messy_dir, tmp_path
):
    report = collect_records(
        queries.inject_corrections(spark, messy_dir, 0.5, output_dir=str(tmp_path))
    )
    purchases, items = (
        {
            key_of(row, feed): row
            for row in collect_records(current(read_feed(spark, messy_dir, feed), feed))
        }
        for feed in (PURCHASE, ITEM)
    )
    items = {key: row for key, row in items.items() if None not in key}
    eligible_keys = [
        key
        for key, row in purchases.items()
        if row[ARRIVAL_TIME] and key_of(row, ITEM) in items
    ]
    assert_rows_equal(map(key_of, report), eligible_keys)

    appended_rows = defaultdict(list)
    for row in report:
        old_purchase = purchases[key_of(row)]
        old_item = items[key_of(old_purchase, ITEM)]
        quantity = row["new_quantity"]
        price = old_item["purchase_value"]
        arrival_time = row["new_arrival"]
        assert list(row.values())[2:6] == [
            old_purchase[ARRIVAL_TIME],
            old_purchase["purchase_total_value"],
            old_item["item_quantity"],
            price,
        ]
        assert row["new_total"] == (
            None if None in (quantity, price) else quantity * price
        )
        assert (quantity is None) == (arrival_time is None)
        if arrival_time:
            assert quantity in set(range(1, 7)) - {old_item["item_quantity"]}
            assert (arrival_time - old_purchase[ARRIVAL_TIME]) / timedelta(
                hours=1
            ) in range(1, 6)
            appended_rows[PURCHASE.name].append(
                with_arrival_time(
                    old_purchase | {"purchase_total_value": row["new_total"]},
                    arrival_time,
                )
            )
            appended_rows[ITEM.name].append(
                with_arrival_time(old_item | {"item_quantity": quantity}, arrival_time)
            )
    assert_count_close(len(appended_rows[ITEM.name]), len(report) / 2)
    for feed, df in read_bronze(spark, str(tmp_path)).by_feed():
        assert count_row_occurrences(collect_records(df)) == count_row_occurrences(
            messy[feed.name] + appended_rows[feed.name]
        )


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_inject_late_arrivals_updates_one_earliest_row_per_key_and_feed(
    spark, messy, messy_dir, tmp_path, split_hot_keys, share
):
    report = collect_records(
        queries.inject_late_arrivals(spark, messy_dir, share, output_dir=str(tmp_path))
    )
    extra_info_by_key = group_by_key(messy[EXTRA_INFO.name])

    def get_first_arrival(rows):
        return min(
            (row[ARRIVAL_TIME] for row in rows if row[ARRIVAL_TIME]), default=None
        )

    def get_business_date(rows):
        return max(
            (
                row[name]
                for row in rows
                for name in ("order_date", "release_date")
                if row[name]
            ),
            default=None,
        )

    events_by_key = group_by_key(messy[PURCHASE.name])
    summaries = [
        (
            *key,
            get_business_date(rows),
            get_first_arrival(rows),
            get_first_arrival(extra_info_by_key[key]),
        )
        for key, rows in events_by_key.items()
    ]
    assert_rows_equal(
        [tuple(row.values())[:5] for row in report],
        [summary for summary in summaries if None not in summary[:4]],
    )
    delayed_by_key = {key_of(row): row for row in report if row["new_arrival"]}
    assert_count_close(len(delayed_by_key), share * len(report))
    assert {
        (row["new_arrival"].date() - row["business_date"]).days
        for row in delayed_by_key.values()
    } <= set(range(1, 16))
    assert all(
        row["rows_moved"]
        == (key_of(row) in delayed_by_key) * (2 if row["first_extra_arrival"] else 1)
        for row in report
    )

    for feed, column in [
        (PURCHASE, "first_arrival"),
        (EXTRA_INFO, "first_extra_arrival"),
    ]:
        counts_before = count_row_occurrences(messy[feed.name])
        counts_after = count_row_occurrences(
            collect_records(read_feed(spark, str(tmp_path), feed))
        )
        removed_rows = list(map(dict, (counts_before - counts_after).elements()))
        first_arrivals = [
            (*key, row[column]) for key, row in delayed_by_key.items() if row[column]
        ]
        assert_rows_equal(
            [(*key_of(row), row[ARRIVAL_TIME]) for row in removed_rows], first_arrivals
        )
        assert counts_after - counts_before == count_row_occurrences(
            with_arrival_time(row, delayed_by_key[key_of(row)]["new_arrival"])
            for row in removed_rows
        )


def test_mock_feeds_contain_planned_fault_scenarios(spark, medium_dir, tmp_path):
    scenario_shares_df = queries.mock_feeds(spark, medium_dir, output_dir=str(tmp_path))
    plan_df = plan_test_feed(read_export(spark, medium_dir)).where(
        "order_date IS NOT NULL"
    )
    assert_rows_equal(
        scenario_shares_df.select("scenario", "purchases"),
        plan_df.groupBy("scenario").count(),
    )

    purchases_df = read_csv_bronze(spark, str(tmp_path)).purchases
    # A correction cannot be detected in the purchase feed when the total is null.
    priced_df = plan_df.where("item_quantity * purchase_value IS NOT NULL").select(
        "purchase_id", "scenario"
    )
    assert_rows_equal(
        audits.label_fault_scenarios(purchases_df)
        .join(priced_df, "purchase_id", "semi")
        .select(*priced_df.columns),
        priced_df,
    )
    assert checks.find_lifecycle_violations(purchases_df).isEmpty()
    assert checks.find_inconsistent_dates(purchases_df).isEmpty()


def test_drill_fails_when_late_events_can_revert_purchase_status(
    spark, small_dir, tmp_path
):
    export_df = read_export(spark, small_dir)
    producer_ranges = read_producer_ranges(spark, small_dir)
    with pytest.raises(DrillFailed):
        run_drill(
            export_df,
            producer_ranges,
            str(tmp_path),
            REPORTING_PERIOD,
            policy=LATEST_ARRIVAL_POLICY,
        )
