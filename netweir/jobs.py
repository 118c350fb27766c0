"""Job registry, grouped by subject. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from netweir.graph import components, rank, reach
from netweir.maintenance import (
    changes,
    file_listing,
    landing,
    layout,
    retention,
    snapshots,
)
from netweir.models import clusters, flow_shapes, load_forecast, threat_scores
from netweir.monitoring import consumers, sizing, topics
from netweir.operators import (
    address_plan,
    drafts,
    generate,
    payload,
    pseudonyms,
    publish,
    quality,
    repair,
    sampling,
)
from netweir.streaming import (
    evolution,
    fleet,
    floods,
    heavy_hitters,
    ingest,
    inventory,
    late_split,
    merge,
    minute_traffic,
    quarantine,
    refinement,
    relay,
    replays,
    replies,
    sessions,
    tuning,
)
from netweir.streaming.zones import stream_zone_enrich
from netweir.traffic import conversations, estimates, threats, volumes, zones

Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "Ingest": (
        ingest.ingest_flow_topic,
        ingest.ingest_into_existing_table,
        ingest.ingest_from_saved_offsets,
        ingest.ingest_rate_limited,
        ingest.fanout_partitioned_ingest,
        fleet.ingest_stop_on_damage,
        quarantine.ingest_with_quarantine,
        evolution.evolve_flow_schema,
        merge.merge_new_flows,
        relay.repartition_topic,
    ),
    "Load tests": (
        address_plan.cidr_expand,
        address_plan.address_sample,
        drafts.complete_flow_drafts,
        generate.generate_flows,
        payload.avro_encode_records,
        publish.publish_flow_load,
        publish.replay_table_to_topic,
        relay.replay_endless_stream,
        fleet.load_test_round_trip,
        tuning.ingest_settings_benchmark,
    ),
    "Table upkeep": (
        layout.write_distribution_modes,
        layout.avro_file_write,
        landing.avro_landing_to_parquet,
        file_listing.compaction_plan,
        file_listing.small_file_report,
        retention.expire_old_days,
        changes.merge_on_read_changes,
        snapshots.snapshot_expiry_plan,
        snapshots.manifest_rewrite_plan,
        snapshots.orphan_file_audit,
        sampling.sample_flows_by_size,
    ),
    "Quality and repair": (
        quality.validate_flow_records,
        quality.typed_flow_table,
        quality.replay_duplicate_profile,
        quality.reconcile_topic_with_table,
        repair.backfill_skipped_offsets,
        repair.redrive_framed_messages,
        pseudonyms.pseudonymize_flow_export,
    ),
    "Monitoring": (
        topics.topic_throughput,
        topics.partition_balance,
        topics.offset_gaps,
        topics.trigger_backlog,
        topics.ingest_delay_percentiles,
        consumers.consumer_lag,
        consumers.batch_throughput,
        consumers.delivery_audit,
        sizing.payload_field_sizes,
        sizing.wire_compression_ratios,
        sizing.trigger_interval_files,
        sizing.executor_idle_gaps,
    ),
    "Live tables": (
        minute_traffic.stream_minute_traffic,
        replays.stream_drop_replays,
        late_split.stream_late_split,
        stream_zone_enrich,
        sessions.stream_host_sessions,
        sessions.stream_exporter_silence,
        floods.stream_flood_alerts,
        replies.stream_reply_match,
        heavy_hitters.stream_heavy_hitters,
        inventory.upsert_host_inventory,
        refinement.refine_landed_stream,
    ),
    "Traffic": (
        volumes.protocol_totals,
        volumes.top_talkers,
        volumes.service_rollup,
        volumes.exporter_bandwidth,
        zones.zone_traffic_matrix,
        zones.block_usage,
        conversations.stitch_conversations,
        threats.scan_sources,
        threats.beacon_pairs,
        estimates.approx_distinct_hosts,
        estimates.approx_flow_size_quantiles,
    ),
    "Graphs and models": (
        components.host_components,
        rank.host_rank,
        reach.login_reach,
        clusters.host_behaviour_clusters,
        threat_scores.host_threat_classifier,
        load_forecast.exporter_load_forecast,
        flow_shapes.stream_anomaly_scores,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
