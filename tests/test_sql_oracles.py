"""Each query against its reference SQL in DuckDB, over the same tables."""

import os

import pytest

from reqscope.functions.paths import PATH_FOLDING_SQL
from reqscope.operators import analytics, packets, partials, percentiles
from reqscope.operators.logs import LABEL_SETS_SQL
from reqscope.operators.reports import MINUTE_REPORT_SQL, PATH_REPORT_SQL, TAG_REPORT_SQL
from reqscope.operators.requests import PROMOTED_TAGS_SQL
from reqscope.plans import queries as q
from reqscope.plans.ingest import FEED_ROUTING_SQL
from tests.compare import assert_same, duck, spark_rows

CASES = [
    ("minute_report", q.minute_report, MINUTE_REPORT_SQL),
    ("path_report", q.path_report, PATH_REPORT_SQL),
    ("tag_report", q.tag_report, TAG_REPORT_SQL),
    ("promoted_tags", q.promoted_tags, PROMOTED_TAGS_SQL),
    ("path_folding", q.path_folding, PATH_FOLDING_SQL),
    ("label_sets", q.label_sets, LABEL_SETS_SQL),
    ("daily_server_summary", q.daily_server_summary, analytics.DAILY_SERVER_SUMMARY_SQL),
    ("error_rate_by_script", q.error_rate_by_script, analytics.ERROR_RATE_BY_SCRIPT_SQL),
    ("status_mix_hourly", q.status_mix_hourly, analytics.STATUS_MIX_HOURLY_SQL),
    ("slowest_scripts_daily_topk", q.slowest_scripts_daily_topk, analytics.SLOWEST_SCRIPTS_DAILY_TOPK_SQL),
    ("distinct_scripts_per_host", q.distinct_scripts_per_host, analytics.DISTINCT_SCRIPTS_PER_HOST_SQL),
    ("timer_breakdown_hourly", q.timer_breakdown_hourly, analytics.TIMER_BREAKDOWN_HOURLY_SQL),
    ("timer_tag_pairs_topk", q.timer_tag_pairs_topk, analytics.TIMER_TAG_PAIRS_TOPK_SQL),
    ("timer_share_by_script", q.timer_share_by_script, analytics.TIMER_SHARE_BY_SCRIPT_SQL),
    ("cpu_load_by_host", q.cpu_load_by_host, analytics.CPU_LOAD_BY_HOST_SQL),
    ("size_by_country", q.size_by_country, analytics.SIZE_BY_COUNTRY_SQL),
    ("tag_value_cardinality", q.tag_value_cardinality, analytics.TAG_VALUE_CARDINALITY_SQL),
    ("tag_override_audit", q.tag_override_audit, analytics.TAG_OVERRIDE_AUDIT_SQL),
    ("host_silence_gaps", q.host_silence_gaps, analytics.HOST_SILENCE_GAPS_SQL),
    ("traffic_vs_previous_day", q.traffic_vs_previous_day, analytics.TRAFFIC_VS_PREVIOUS_DAY_SQL),
    ("apdex_by_script", q.apdex_by_script, analytics.APDEX_BY_SCRIPT_SQL),
    ("sliding_rate_5min", q.sliding_rate_5min, analytics.SLIDING_RATE_5MIN_SQL),
    ("rate_spikes", q.rate_spikes, analytics.RATE_SPIKES_SQL),
    ("host_activity_sessions", q.host_activity_sessions, analytics.HOST_ACTIVITY_SESSIONS_SQL),
    ("req_time_histogram", q.req_time_histogram, analytics.REQ_TIME_HISTOGRAM_SQL),
    ("https_share_daily", q.https_share_daily, analytics.HTTPS_SHARE_DAILY_SQL),
    ("latency_percentiles_exact", q.latency_percentiles_exact, percentiles.LATENCY_PERCENTILES_EXACT_SQL),
    ("timer_value_percentiles", q.timer_value_percentiles, percentiles.TIMER_VALUE_PERCENTILES_SQL),
    ("compact_minute_reports", q.compact_minute_reports, partials.COMPACT_MINUTE_REPORTS_SQL),
    ("compact_tag_reports", q.compact_tag_reports, partials.COMPACT_TAG_REPORTS_SQL),
    ("hourly_rollup", q.hourly_rollup, partials.HOURLY_ROLLUP_SQL),
    ("country_os_matrix", q.country_os_matrix, partials.COUNTRY_OS_MATRIX_SQL),
    ("raw_vs_report_reconciliation", q.raw_vs_report_reconciliation, partials.RAW_VS_REPORT_RECONCILIATION_SQL),
    ("repeated_packets", q.repeated_packets, packets.REPEATED_PACKETS_SQL),
    ("dedupe_packets", q.dedupe_packets, packets.DEDUPE_PACKETS_SQL),
    ("feed_routing", q.feed_routing, FEED_ROUTING_SQL),
]


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, name, query, sql):
    for folder in _folders(data_root):
        actual = spark_rows(query(spark, folder))
        expected = duck(folder, sql)
        assert_same(actual, expected, columns=list(expected[0]) if expected else None)
