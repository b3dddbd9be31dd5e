"""Tests that each query with an exact result matches its reference SQL in DuckDB."""

from operator import attrgetter

import pytest

from tallylake.analytics import queries as analytics
from tallylake.analytics import sql as analytics_sql
from tallylake.faults import queries as faults
from tallylake.faults import sql as faults_sql
from tallylake.functions import queries as functions
from tallylake.functions import sql as functions_sql
from tallylake.jobs import queries as jobs
from tallylake.jobs import sql as jobs_sql
from tallylake.monitoring import queries as monitoring
from tallylake.monitoring import sql as monitoring_sql
from tallylake.plans import queries as plans
from tallylake.plans import sql as plans_sql
from tallylake.quality import queries as quality
from tallylake.quality import sql as quality_sql
from tallylake.sources import sql as sources_sql
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    jobs.bronze_load: sources_sql.ACCEPTED_LINES,
    jobs.hourly_silver_merge: jobs_sql.SILVER_WITH_LANDED_FILES,
    jobs.daily_gold_catchup: jobs_sql.GOLD_AS_FIRST_PUBLISHED,
    jobs.hourly_quarantine: jobs_sql.DESTINATIONS_AFTER_LANDING,
    jobs.bronze_driven_repair: jobs_sql.GOLD_REPAIRED_FROM_LANDED_FILES,
    jobs.gmv_journal: jobs_sql.DAILY_GMV_CHANGES,
    jobs.quarantine: jobs_sql.PURCHASE_DESTINATIONS,
    jobs.validated_gold_job: jobs_sql.VALIDATED_GOLD,
    jobs.bronze_rejects: sources_sql.REJECTED_LINES,
    jobs.bronze_compaction: jobs_sql.COMPACTED_PURCHASES,
    jobs.gold_table: jobs_sql.MONTH_TO_DATE,
    jobs.parquet_scan: jobs_sql.COUNTED_AMOUNTS,
    jobs.parquet_sink: plans_sql.SILVER,
    jobs.replace_table: plans_sql.SILVER,
    jobs.partitioned_sink: plans_sql.DAILY_GMV,
    jobs.filter_one_date: jobs_sql.GOLD_OF_LAST_DAY,
    plans.daily_gmv: plans_sql.DAILY_GMV,
    plans.sort_gmv: plans_sql.DAILY_SALES,
    plans.distinct_dates: plans_sql.DATES_WITH_SALES,
    plans.purchase_clean: plans_sql.SILVER,
    plans.dedup_across_partitions: plans_sql.SILVER_WITH_UNIQUE_IDS,
    plans.latest_by_lifecycle: plans_sql.SILVER_BY_LIFECYCLE,
    plans.silver_as_of: plans_sql.SILVER_AS_OF,
    plans.latest_purchase: plans_sql.CURRENT_PURCHASES,
    plans.latest_item: plans_sql.CURRENT_ITEMS,
    plans.latest_extra_info: plans_sql.CURRENT_EXTRA_INFO,
    plans.latest_by_key: plans_sql.LATEST_EVENT_PER_USER,
    plans.rank_versions: plans_sql.RANKED_VERSIONS,
    plans.join_item: plans_sql.PURCHASES_WITH_ITEM,
    plans.join_extra_info: plans_sql.PURCHASES_WITH_SUBSIDIARY,
    plans.project_columns: plans_sql.GOLD_INPUT,
    plans.filter_released: plans_sql.RELEASED_PURCHASES,
    plans.filter_status: plans_sql.PURCHASES_WITH_COUNTED_STATUS,
    plans.filter_date_range: plans_sql.PURCHASES_IN_QUARTER,
    plans.purchase_history: plans_sql.PURCHASE_HISTORY,
    plans.enrich_events_as_of: plans_sql.ENRICHED_PURCHASE_EVENTS,
    plans.lookup_by_range: plans_sql.PRODUCT_OWNERS,
    functions.previous_local_day: functions_sql.PREVIOUS_LOCAL_DAY,
    functions.month_partition_key: functions_sql.ORDER_MONTH,
    functions.arrival_date: functions_sql.DERIVED_ARRIVAL_DATE,
    functions.shift_date: functions_sql.RELEASE_DUE,
    functions.shift_timestamp: functions_sql.FIRST_GOLD_RUN,
    functions.latest_business_date: functions_sql.BUSINESS_DATE,
    functions.line_total: functions_sql.LINE_TOTAL,
    quality.check_required: quality_sql.MISSING_FIELDS_BY_DAY,
    quality.check_domain: quality_sql.DOMAIN_VIOLATIONS,
    quality.check_totals: quality_sql.TOTAL_MISMATCHES,
    quality.check_references: quality_sql.DANGLING_KEYS,
    quality.check_lifecycle: quality_sql.LIFECYCLE_VIOLATIONS,
    quality.check_dates: quality_sql.INCONSISTENT_DATES,
    quality.check_producer: quality_sql.PRODUCER_MISMATCHES,
    quality.version_conflicts: quality_sql.CONFLICTING_VERSIONS,
    quality.feed_profile: quality_sql.FEED_PROFILE,
    quality.scenario_distribution: quality_sql.SCENARIO_SHARES,
    quality.late_rollbacks: quality_sql.ROLLED_BACK_PURCHASES,
    quality.gmv_reconciliation: quality_sql.ROW_OUTCOMES,
    quality.producer_total_limits: quality_sql.PRODUCER_TOTAL_LIMITS,
    quality.landing_audit: sources_sql.LANDING_AUDIT,
    monitoring.layer_row_counts: monitoring_sql.ROWS_PER_LAYER,
    monitoring.monitor_row_counts: monitoring_sql.VOLUME_VS_WEEKDAY_AVERAGE,
    monitoring.monitor_join_coverage: monitoring_sql.JOIN_COVERAGE,
    monitoring.approx_hot_keys: monitoring_sql.HOT_KEYS,
    monitoring.monitor_freshness: monitoring_sql.FRESHNESS,
    monitoring.ingestion_gaps: monitoring_sql.DELIVERY_GAPS,
    monitoring.arrival_lag: monitoring_sql.LAG_HISTOGRAM,
    monitoring.monitor_gmv: monitoring_sql.GMV_VS_MOVING_AVERAGES,
    monitoring.gmv_change_drivers: monitoring_sql.BIGGEST_MOVERS,
    monitoring.gmv_restatements: monitoring_sql.SALES_BY_AGE,
    monitoring.stale_partitions: monitoring_sql.STALE_FIGURES,
    analytics.gmv_rule_comparison: analytics_sql.GMV_BY_RULE_VARIANT,
    analytics.net_revenue: analytics_sql.NET_REVENUE,
    analytics.top_products: analytics_sql.BEST_SELLING_PRODUCTS,
    analytics.producer_ledger: analytics_sql.PRODUCER_STATEMENTS,
    analytics.buyer_cohorts: analytics_sql.COHORT_SALES,
    analytics.status_funnel: analytics_sql.STATUS_FUNNEL,
    analytics.status_transitions: analytics_sql.STATUS_TRANSITIONS,
    analytics.linked_purchases: analytics_sql.RETRY_GROUPS,
    faults.fault_drill: faults_sql.EXPORT_DAILY_SALES,
}

KEY_WINDOW_QUERIES = [
    plans.rank_versions,
    plans.purchase_history,
    plans.enrich_events_as_of,
    quality.gmv_reconciliation,
    analytics.status_transitions,
    analytics.producer_ledger,
]


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=attrgetter("__name__"))
def test_query_matches_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("folder", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("query", KEY_WINDOW_QUERIES, ids=attrgetter("__name__"))
def test_query_matches_sql_with_hot_key_splitting(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
