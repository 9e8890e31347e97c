"""Queries over a folder of input tables, one function per query.

Each function takes a session and the folder holding the tables
(``packets``, ``request_rows``, ``request_lines``, ``report_partials``,
``tag_partials``, ``feeds``) and returns a DataFrame.  Jobs that write
(ingest, delivery, compaction) write below a new run folder in the
session's shared folder and return what they stored, read back.  Where a
job posts to an endpoint, these functions use a recording transport in
that run folder instead of a network sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.operators import analytics, causes, models, packets as packet_ops, partials, percentiles
from reqscope.operators.logs import label_sets as label_sets_of, log_lines as log_lines_of, log_streams as log_streams_of
from reqscope.operators.reports import fold_paths, minute_report as minute_report_of, path_report as path_report_of
from reqscope.operators.reports import tag_report as tag_report_of
from reqscope.operators.requests import promoted_tags as promoted_tags_of
from reqscope.operators.requests import request_tags as request_tags_of
from reqscope.operators.requests import request_timers as request_timers_of
from reqscope.operators.requests import to_requests
from reqscope.plans import export, ingest, maintenance
from reqscope.plans.tables import read
from reqscope.schemas import DIMS, REQUESTS
from reqscope.session import configure, run_folder
from reqscope.sinks.delivery import RecordingTransport
from reqscope.sources import store
from reqscope.sources.jsonl import jsonl_lines, load_lines
from reqscope.sources.packets import accepted, decode_packets, packet_rejects as packet_rejects_of


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return read(spark, d, "request_rows")


def _packet_requests(spark: SparkSession, d: str, feed: str | None = None) -> DataFrame:
    packets = read(spark, d, "packets")
    if feed is not None:
        packets = packets.where(F.col("feed") == feed)
    return to_requests(decode_packets(ingest.spread(packets)), keep_feed=True)


# -- decoding -----------------------------------------------------------------

def decode_packets_query(spark: SparkSession, d: str) -> DataFrame:
    """Every packet decoded and validated, with ``error`` null when accepted."""
    configure(spark)
    return decode_packets(ingest.spread(read(spark, d, "packets")))


def packet_rejects(spark: SparkSession, d: str) -> DataFrame:
    """The quarantine: packets that cannot become request rows, with a reason."""
    configure(spark)
    return packet_rejects_of(ingest.spread(read(spark, d, "packets")))


def requests_from_packets(spark: SparkSession, d: str) -> DataFrame:
    """One typed request row per accepted packet, all feeds, with the feed."""
    configure(spark)
    return _packet_requests(spark, d)


def request_tags(spark: SparkSession, d: str) -> DataFrame:
    """Every resolved request tag of every accepted packet, with its 1-based position."""
    configure(spark)
    return request_tags_of(decode_packets(ingest.spread(read(spark, d, "packets"))))


def request_timers(spark: SparkSession, d: str) -> DataFrame:
    """Every timer of every accepted packet with its hit count, value and resolved tag lists."""
    configure(spark)
    return request_timers_of(decode_packets(ingest.spread(read(spark, d, "packets"))))


# -- rows and reports over stored rows ----------------------------------------

def promoted_tags(spark: SparkSession, d: str) -> DataFrame:
    """Stored rows' dimensions and timestamp with the os, country and http_host tags as columns."""
    configure(spark)
    return promoted_tags_of(_requests(spark, d))


def path_folding(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct stored path with its folded form."""
    configure(spark)
    paths = _requests(spark, d).select("script_name").distinct()
    return fold_paths(paths.withColumn("original", F.col("script_name"))).select(
        F.col("original").alias("script_name"), F.col("script_name").alias("folded")
    )


def minute_report(spark: SparkSession, d: str) -> DataFrame:
    """Per-minute traffic, latency, CPU, size and memory by host, server, script, status and scheme."""
    configure(spark)
    return minute_report_of(_requests(spark, d))


def path_report(spark: SparkSession, d: str) -> DataFrame:
    """The minute report grouped by folded path."""
    configure(spark)
    return path_report_of(_requests(spark, d))


def tag_report(spark: SparkSession, d: str) -> DataFrame:
    """Daily request counts by dimensions and promoted tags, for requests naming an http_host."""
    configure(spark)
    return tag_report_of(_requests(spark, d))


def label_sets(spark: SparkSession, d: str) -> DataFrame:
    """Each stored row's log label string."""
    configure(spark)
    return label_sets_of(_requests(spark, d))


def log_lines(spark: SparkSession, d: str) -> DataFrame:
    """Each stored row's log-entry JSON line."""
    configure(spark)
    return log_lines_of(_requests(spark, d))


def log_streams(spark: SparkSession, d: str) -> DataFrame:
    """One log stream (labels and a single entry) per stored row."""
    configure(spark)
    return log_streams_of(_requests(spark, d))


def push_bodies(spark: SparkSession, d: str) -> DataFrame:
    """The stored rows' log streams wrapped into push bodies of at most 1000 streams."""
    configure(spark)
    return export.push_bodies(log_streams_of(_requests(spark, d)), "bodies")


def jsonl_bulk_export(spark: SparkSession, d: str) -> DataFrame:
    """Each stored row as one bulk-insert JSON line."""
    configure(spark)
    return jsonl_lines(_requests(spark, d))


# -- ingest and export jobs ---------------------------------------------------

def php_feed_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Ingest the php packets into a new store; return the stored raw rows."""
    configure(spark)
    root = run_folder(spark, "php_feed_ingest")
    return ingest.php_feed_ingest(spark, read(spark, d, "packets"), root, "landed")


def nginx_path_feed(spark: SparkSession, d: str) -> DataFrame:
    """Ingest the nginx packets into a new store; return the merged path report."""
    configure(spark)
    root = run_folder(spark, "nginx_path_feed")
    return ingest.nginx_path_feed(spark, read(spark, d, "packets"), root, "landed")


def feed_routing(spark: SparkSession, d: str) -> DataFrame:
    """Packets with their feed's configuration; unknown feeds go to a quarantine."""
    configure(spark)
    routed, unknown = ingest.route_feeds(read(spark, d, "packets"), read(spark, d, "feeds"))
    store.append_batch(unknown, f"{run_folder(spark, 'feed_routing')}/unknown_feeds", "landed", time_col="received_at")
    return routed


def _feed_config(spark: SparkSession, d: str, feed: str) -> dict:
    row = read(spark, d, "feeds").where(F.col("feed") == feed).first()
    return row.asDict() if row else {}


def log_export(spark: SparkSession, d: str, feed: str = "php") -> DataFrame:
    """Push log entries of one feed's accepted packets; return the entries received."""
    configure(spark)
    run = run_folder(spark, "log_export")
    sink = RecordingTransport(f"{run}/sink")
    url = _feed_config(spark, d, "logs").get("sink_url", "")
    export.log_export(read(spark, d, "packets"), sink, url, f"{run}/quarantine", "landed", feed)
    return export.recorded_entries(spark, sink.folder).select("labels", "ts", "line")


def bulk_insert_delivery(spark: SparkSession, d: str, cap_bytes: int = export.DEFAULT_BODY_BYTES) -> DataFrame:
    """Deliver the stored rows as bulk-insert bodies; return the delivered lines."""
    configure(spark)
    run = run_folder(spark, "bulk_insert_delivery")
    sink = RecordingTransport(f"{run}/sink")
    config = _feed_config(spark, d, "php")
    export.deliver_lines(_requests(spark, d), sink, config.get("sink_url", ""), config.get("target_table", ""),
                         "rows", cap_bytes)
    return export.recorded_lines(spark, sink.folder)


def log_push_delivery(spark: SparkSession, d: str, limit: int = export.DEFAULT_STREAMS_PER_BODY) -> DataFrame:
    """Deliver the stored rows' log streams as push bodies; return the delivered entries."""
    configure(spark)
    run = run_folder(spark, "log_push_delivery")
    sink = RecordingTransport(f"{run}/sink")
    url = _feed_config(spark, d, "logs").get("sink_url", "")
    export.deliver_log_streams(log_streams_of(_requests(spark, d)), sink, url, "rows", limit)
    return export.recorded_entries(spark, sink.folder)


def jsonl_bulk_load(spark: SparkSession, d: str) -> DataFrame:
    """Load bulk-insert lines into a new raw table; return the stored rows."""
    configure(spark)
    root = run_folder(spark, "jsonl_bulk_load")
    return ingest.load_bulk_lines(spark, read(spark, d, "request_lines"), root, "lines")


def lines_minute_report(spark: SparkSession, d: str) -> DataFrame:
    """The minute report built straight from bulk-insert JSON lines."""
    configure(spark)
    rows, _ = load_lines(ingest.spread(read(spark, d, "request_lines")))
    return minute_report_of(rows)


# -- stored report partials --------------------------------------------------

def compact_minute_reports(spark: SparkSession, d: str) -> DataFrame:
    """Per-flush minute report rows merged once per key, written as a new generation and read back."""
    configure(spark)
    root = run_folder(spark, "compact_minute_reports")
    return maintenance.compact_report(spark, read(spark, d, "report_partials"), root, "minute")


def compact_tag_reports(spark: SparkSession, d: str) -> DataFrame:
    """Per-flush daily tag report rows merged once per key, written as a new generation and read back."""
    configure(spark)
    root = run_folder(spark, "compact_tag_reports")
    return maintenance.compact_report(spark, read(spark, d, "tag_partials"), root, "tag")


def hourly_rollup(spark: SparkSession, d: str) -> DataFrame:
    """Per-flush minute report rows rolled up to hours, replayed flushes counted once."""
    configure(spark)
    return partials.hourly_rollup_of_partials(read(spark, d, "report_partials"))


def country_os_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Daily request counts by country and operating system from the tag report rows."""
    configure(spark)
    return partials.country_os_matrix(read(spark, d, "tag_partials"))


def raw_vs_report_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per minute, stored raw request counts against the stored php report's."""
    configure(spark)
    return partials.raw_vs_report_reconciliation(_requests(spark, d), read(spark, d, "report_partials"))


# -- dashboards over stored rows ---------------------------------------------

def daily_server_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per virtual server and day: requests, rows, latency, server errors and active hosts."""
    configure(spark)
    return analytics.daily_server_summary(_requests(spark, d))


def error_rate_by_script(spark: SparkSession, d: str) -> DataFrame:
    """Hourly share of requests answered with a 5xx status, per script."""
    configure(spark)
    return analytics.error_rate_by_script(_requests(spark, d))


def status_mix_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Hourly request counts per server by status class."""
    configure(spark)
    return analytics.status_mix_hourly(_requests(spark, d))


def slowest_scripts_daily_topk(spark: SparkSession, d: str) -> DataFrame:
    """For each day, the ten scripts with the most total request time."""
    configure(spark)
    return analytics.slowest_scripts_daily_topk(_requests(spark, d))


def latency_percentiles_exact(spark: SparkSession, d: str) -> DataFrame:
    """Exact hourly nearest-rank p50, p95 and p99 request time per script."""
    configure(spark)
    return percentiles.latency_percentiles_exact(_requests(spark, d))


def latency_percentiles_approx(spark: SparkSession, d: str) -> DataFrame:
    """Hourly request-time percentiles per script from a quantile sketch."""
    configure(spark)
    return percentiles.latency_percentiles_approx(_requests(spark, d))


def timer_value_percentiles(spark: SparkSession, d: str) -> DataFrame:
    """Exact hourly p50, p95 and p99 timer values per timer tag pair."""
    configure(spark)
    return percentiles.timer_value_percentiles(_requests(spark, d))


def distinct_scripts_per_host(spark: SparkSession, d: str) -> DataFrame:
    """Daily number of distinct scripts each host served."""
    configure(spark)
    return analytics.distinct_scripts_per_host(_requests(spark, d))


def distinct_scripts_per_host_approx(spark: SparkSession, d: str) -> DataFrame:
    """Daily distinct-script estimates per host from HyperLogLog++ sketches."""
    configure(spark)
    return analytics.distinct_scripts_per_host_approx(_requests(spark, d))


def timer_breakdown_hourly(spark: SparkSession, d: str) -> DataFrame:
    """Hourly timer counts, hits and time by timer tag name and value."""
    configure(spark)
    return analytics.timer_breakdown_hourly(_requests(spark, d))


def timer_share_by_script(spark: SparkSession, d: str) -> DataFrame:
    """Daily share of request time covered by timers, per script."""
    configure(spark)
    return analytics.timer_share_by_script(_requests(spark, d))


def cpu_load_by_host(spark: SparkSession, d: str) -> DataFrame:
    """Per-minute CPU seconds and mean busy cores per host."""
    configure(spark)
    return analytics.cpu_load_by_host(_requests(spark, d))


def memory_heaviest_requests(spark: SparkSession, d: str) -> DataFrame:
    """The hundred stored rows with the highest peak memory, ranked."""
    configure(spark)
    return analytics.memory_heaviest_requests(_requests(spark, d))


def size_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Daily response volume by the country tag."""
    configure(spark)
    return analytics.size_by_country(_requests(spark, d))


def tag_value_cardinality(spark: SparkSession, d: str) -> DataFrame:
    """Per tag name: rows carrying it, occurrences and distinct values."""
    configure(spark)
    return analytics.tag_value_cardinality(_requests(spark, d))


def tag_override_audit(spark: SparkSession, d: str) -> DataFrame:
    """Tag names that repeat within a row or shadow a dimension, with row counts."""
    configure(spark)
    return analytics.tag_override_audit(_requests(spark, d))


def host_silence_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Stretches of more than five minutes without a stored request, per host."""
    configure(spark)
    return analytics.host_silence_gaps(_requests(spark, d))


def traffic_vs_previous_day(spark: SparkSession, d: str) -> DataFrame:
    """Hourly requests per server next to the same hour one day earlier."""
    configure(spark)
    return analytics.traffic_vs_previous_day(_requests(spark, d))


def apdex_by_script(spark: SparkSession, d: str) -> DataFrame:
    """Daily Apdex score per script for a 0.5 s target."""
    configure(spark)
    return analytics.apdex_by_script(_requests(spark, d))


def sliding_rate_5min(spark: SparkSession, d: str) -> DataFrame:
    """Requests per server in five-minute windows sliding by one minute."""
    configure(spark)
    return analytics.sliding_rate_5min(_requests(spark, d))


def rate_spikes(spark: SparkSession, d: str) -> DataFrame:
    """Minutes where a server's requests exceed three times its trailing hourly mean."""
    configure(spark)
    return analytics.rate_spikes(_requests(spark, d))


def host_activity_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Activity sessions per host, split by more than five minutes of silence."""
    configure(spark)
    return analytics.host_activity_sessions(_requests(spark, d))


def req_time_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Per-script counts of request times in fixed millisecond buckets."""
    configure(spark)
    return analytics.req_time_histogram(_requests(spark, d))


def https_share_daily(spark: SparkSession, d: str) -> DataFrame:
    """Daily share of requests served over https per server."""
    configure(spark)
    return analytics.https_share_daily(_requests(spark, d))


def label_set_cardinality(spark: SparkSession, d: str) -> DataFrame:
    """Hourly number of distinct log label strings and rows."""
    configure(spark)
    return analytics.label_set_cardinality(_requests(spark, d))


def timer_tag_pairs_topk(spark: SparkSession, d: str) -> DataFrame:
    """For each day, the twenty timer tag pairs with the most hits."""
    configure(spark)
    return analytics.timer_tag_pairs_topk(_requests(spark, d))


def latency_anomaly_detection(spark: SparkSession, d: str) -> DataFrame:
    """Minutes whose mean request time is far from the script's usual minute."""
    configure(spark)
    return models.latency_anomaly_detection(_requests(spark, d))


def script_profile_clustering(spark: SparkSession, d: str) -> DataFrame:
    """Scripts grouped by k-means over latency, CPU, size and memory profiles."""
    configure(spark)
    return models.script_profile_clustering(_requests(spark, d))


def traffic_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Next-day per-minute request forecast per server from the mean of past days."""
    configure(spark)
    return models.traffic_forecast(_requests(spark, d))


# -- packet-side monitoring ---------------------------------------------------

def feed_volume_per_minute(spark: SparkSession, d: str) -> DataFrame:
    """Per feed and arrival minute: packets, accepted, rejected and bytes."""
    configure(spark)
    messages = decode_packets(ingest.spread(read(spark, d, "packets")), keep_payload=True)
    return packet_ops.feed_volume_per_minute(messages)


def quarantine_summary(spark: SparkSession, d: str) -> DataFrame:
    """Daily count and size of rejected packets per feed and reason."""
    configure(spark)
    messages = decode_packets(ingest.spread(read(spark, d, "packets")), keep_payload=True)
    return packet_ops.quarantine_summary(messages)


def repeated_packets(spark: SparkSession, d: str) -> DataFrame:
    """Packets that landed more than once, with their copy count."""
    configure(spark)
    return packet_ops.repeated_packets(read(spark, d, "packets"))


def dedupe_packets(spark: SparkSession, d: str) -> DataFrame:
    """One row per distinct landed packet."""
    configure(spark)
    return packet_ops.dedupe_packets(read(spark, d, "packets"))


def busiest_paths_hourly_topk(spark: SparkSession, d: str) -> DataFrame:
    """For each hour, the twenty folded nginx paths with the most requests."""
    configure(spark)
    return packet_ops.busiest_paths_hourly_topk(_packet_requests(spark, d, "nginx"))


def heavy_hitter_paths_approx(spark: SparkSession, d: str) -> DataFrame:
    """Folded nginx paths estimated to carry at least 1% of nginx requests."""
    configure(spark)
    return packet_ops.heavy_hitter_paths_approx(_packet_requests(spark, d, "nginx"))


def php_vs_nginx_per_minute(spark: SparkSession, d: str) -> DataFrame:
    """Per server and minute, requests seen by the application and web-server feeds."""
    configure(spark)
    packets = read(spark, d, "packets").where(F.col("feed").isin("php", "nginx"))
    return packet_ops.php_vs_nginx_per_minute(to_requests(decode_packets(ingest.spread(packets)), keep_feed=True))


def folded_path_fanout(spark: SparkSession, d: str) -> DataFrame:
    """Per folded nginx path: distinct raw paths absorbed, packets and requests."""
    configure(spark)
    return packet_ops.folded_path_fanout(_packet_requests(spark, d, "nginx"))


def flagship(spark: SparkSession, d: str) -> DataFrame:
    """The minute report of the php feed, straight from landed packets."""
    configure(spark)
    return minute_report_of(_packet_requests(spark, d, "php").select(*DIMS, *[c for c in REQUESTS.fieldNames() if c not in DIMS]))


# -- causes of slow requests -----------------------------------------------------

def report_dimension_cost(spark: SparkSession, d: str) -> DataFrame:
    """How many rows each dimension adds to the minute report of busy traffic."""
    configure(spark)
    return causes.report_dimension_cost(read(spark, d, "busy_requests"))


def slow_hosts_daily(spark: SparkSession, d: str) -> DataFrame:
    """Hosts that answer slower than their peers do for the same scripts."""
    configure(spark)
    return causes.slow_hosts_daily(_requests(spark, d))


def latency_drift_by_script(spark: SparkSession, d: str) -> DataFrame:
    """Scripts that grow slower little by little, and since when."""
    configure(spark)
    return causes.latency_drift(_requests(spark, d))


def release_comparison(spark: SparkSession, d: str, base: str = "1.1.0", new: str = "2.0.1") -> DataFrame:
    """Latency and errors per script in two versions of the application."""
    configure(spark)
    return causes.release_comparison(_requests(spark, d), base, new)


def slow_request_causes(spark: SparkSession, d: str) -> DataFrame:
    """Which timers take longer in a script's slowest requests than in its others."""
    configure(spark)
    return causes.slow_request_causes(_requests(spark, d))


def stored_report_freshness(spark: SparkSession, d: str) -> DataFrame:
    """How recent each feed's stored minute reports are, and how many batches await compaction."""
    configure(spark)
    return causes.report_freshness(read(spark, d, "report_partials"), read(spark, d, "compacted_batches"))


def latency_change_drivers(spark: SparkSession, d: str) -> DataFrame:
    """Why a server's mean request time changed from one day to the next."""
    configure(spark)
    return causes.latency_change_drivers(_requests(spark, d))


def error_common_factors(spark: SparkSession, d: str) -> DataFrame:
    """What failing requests have in common."""
    configure(spark)
    return causes.error_common_factors(_requests(spark, d))


def peak_concurrency_by_host(spark: SparkSession, d: str) -> DataFrame:
    """How many requests each application host ran at once at its hourly peak."""
    configure(spark)
    php = packet_ops.dedupe_packets(read(spark, d, "packets").where(F.col("feed") == "php"))
    return packet_ops.peak_concurrency(accepted(decode_packets(php)))
