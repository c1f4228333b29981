"""Every job with an exact result matches its DuckDB statement."""

import pytest

from lookupforge.jobs import audit, build, insights, publish
from tests.compare import assert_same, duck

CASES = [
    (build.rolling_window_filter, build.ROLLING_WINDOW_FILTER_SQL),
    (build.orders_domain, build.ORDERS_DOMAIN_SQL),
    (build.customer_attributes_domain, build.CUSTOMER_ATTRIBUTES_DOMAIN_SQL),
    (build.order_items_domain, build.ORDER_ITEMS_DOMAIN_SQL),
    (build.shipment_domain, build.SHIPMENT_DOMAIN_SQL),
    (build.customer_support_domain, build.CUSTOMER_SUPPORT_DOMAIN_SQL),
    (build.order_lookup, build.ORDER_LOOKUP_SQL),
    (build.customer_lookup, build.CUSTOMER_LOOKUP_SQL),
    (build.union_all_limit, build.UNION_ALL_LIMIT_SQL),
    (audit.distinct_count, audit.DISTINCT_COUNT_SQL),
    (audit.raw_key_profile, audit.RAW_KEY_PROFILE_SQL),
    (audit.exact_duplicate_report, audit.EXACT_DUPLICATE_REPORT_SQL),
    (audit.orphan_reference_report, audit.ORPHAN_REFERENCE_REPORT_SQL),
    (audit.raw_row_quarantine, audit.RAW_ROW_QUARANTINE_SQL),
    (audit.lookup_freshness_report, audit.LOOKUP_FRESHNESS_REPORT_SQL),
    (audit.enrichment_miss_count, audit.ENRICHMENT_MISS_COUNT_SQL),
    (audit.column_coverage_check, audit.COLUMN_COVERAGE_CHECK_SQL),
    (audit.schema_contract_check, audit.SCHEMA_CONTRACT_CHECK_SQL),
    (audit.enrichment_scope_pruning, audit.ENRICHMENT_SCOPE_PRUNING_SQL),
    (audit.customer_tier_history, audit.CUSTOMER_TIER_HISTORY_SQL),
    (audit.order_line_detail, audit.ORDER_LINE_DETAIL_SQL),
    (audit.product_daily_demand, audit.PRODUCT_DAILY_DEMAND_SQL),
    (audit.carrier_performance, audit.CARRIER_PERFORMANCE_SQL),
    (audit.daily_order_kpis, audit.DAILY_ORDER_KPIS_SQL),
    (audit.top_customers_by_spend, audit.TOP_CUSTOMERS_BY_SPEND_SQL),
    (insights.ticket_context_at_creation, insights.TICKET_CONTEXT_AT_CREATION_SQL),
    (insights.order_timeline, insights.ORDER_TIMELINE_SQL),
    (insights.bought_together, insights.BOUGHT_TOGETHER_SQL),
    (audit.raw_ingest, audit.RAW_INGEST_SQL),
    (audit.lookup_version_diff, audit.LOOKUP_VERSION_DIFF_SQL),
    (audit.incremental_lookup_merge, audit.INCREMENTAL_LOOKUP_MERGE_SQL),
    (publish.gated_refresh, publish.GATED_REFRESH_SQL),
    (publish.atomic_publish, publish.ATOMIC_PUBLISH_SQL),
    (publish.refresh_restart, publish.REFRESH_RESTART_SQL),
    (publish.parquet_export, publish.PARQUET_EXPORT_SQL),
    (publish.key_clustered_layout, publish.KEY_CLUSTERED_LAYOUT_SQL),
    (publish.rollback, publish.ROLLBACK_SQL),
    (publish.version_retention, publish.VERSION_RETENTION_SQL),
    (publish.dated_snapshot, publish.DATED_SNAPSHOT_SQL),
    (publish.history_backfill_snapshots, publish.HISTORY_BACKFILL_SNAPSHOTS_SQL),
    (publish.phase_entry_points, publish.PHASE_ENTRY_POINTS_SQL),
    (publish.multi_division_refresh, publish.MULTI_DIVISION_REFRESH_SQL),
    (publish.point_lookup, publish.POINT_LOOKUP_SQL),
    (publish.secondary_key_lookup, publish.SECONDARY_KEY_LOOKUP_SQL),
    (publish.serving_cast, publish.SERVING_CAST_SQL),
    (publish.row_count_reconcile, publish.ROW_COUNT_RECONCILE_SQL),
    (publish.volume_drop_check, publish.VOLUME_DROP_CHECK_SQL),
    (publish.driving_domain_gate, publish.DRIVING_DOMAIN_GATE_SQL),
    (publish.dq_status, publish.DQ_STATUS_SQL),
]

FAST = {insights.ticket_context_at_creation, insights.order_timeline, insights.bought_together,
        build.orders_domain, build.order_lookup, build.customer_attributes_domain,
        build.shipment_domain, build.order_items_domain, build.customer_support_domain,
        audit.raw_key_profile, audit.exact_duplicate_report, audit.lookup_version_diff,
        audit.incremental_lookup_merge, publish.serving_cast, build.customer_lookup}


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql_statement(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in FAST],
                         ids=[job.__name__ for job, _ in CASES if job in FAST])
def test_matches_sql_statement_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
