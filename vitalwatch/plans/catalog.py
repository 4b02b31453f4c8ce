"""Every named job, for running by name from the command line."""

from __future__ import annotations

from vitalwatch.plans import archiving, bedside, monitoring, registries, replaying, streams

JOBS = {
    # Parsing and grading
    "parse_metric_envelopes": monitoring.parse_metric_envelopes,
    "grade_readings": monitoring.grade_readings_job,
    "reading_event_times": monitoring.reading_event_times,
    "parse_alert_messages": monitoring.parse_alert_messages_job,
    "alert_message_regrade": monitoring.alert_message_regrade,
    "silent_sensor_rows": monitoring.silent_sensor_rows,
    # Tallies and checks
    "level_counts_by_metric": monitoring.level_counts_by_metric,
    "upstream_label_changes": monitoring.upstream_label_changes,
    "readings_on_threshold_bounds": monitoring.readings_on_threshold_bounds,
    "patients_seen": monitoring.patients_seen,
    "alerts_per_patient": monitoring.alerts_per_patient,
    "late_readings": monitoring.late_readings,
    "devices_with_many_patients": monitoring.devices_with_many_patients,
    "attach_metric_config": monitoring.attach_metric_config,
    "reading_catalog_mismatches": monitoring.reading_catalog_mismatches,
    "approx_patients_per_metric_day": monitoring.approx_patients_per_metric_day,
    "approx_value_quantiles": monitoring.approx_value_quantiles,
    # History
    "regrade_history_backfill": monitoring.regrade_history_backfill,
    "history_layout": monitoring.history_layout,
    "readings_by_level": monitoring.readings_by_level,
    "patient_history": monitoring.patient_history,
    "patient_latest_k": monitoring.patient_latest_k,
    "latest_vitals_per_patient": monitoring.latest_vitals_per_patient,
    "alert_preview": monitoring.alert_preview,
    # Bedside and wards
    "alert_burst_suppression": bedside.alert_burst_suppression,
    "alert_episodes": bedside.alert_episodes,
    "alert_vitals_snapshot": bedside.alert_vitals_snapshot,
    "daily_vital_trends": bedside.daily_vital_trends,
    "patient_registry_enrichment": bedside.patient_registry_enrichment,
    "patient_status_board": bedside.patient_status_board,
    "ward_alert_counts": bedside.ward_alert_counts,
    # Streaming
    "monitor_store_stream": streams.monitor_store_stream,
    "alerts_history": streams.alerts_history,
    "batch_summary": streams.batch_summary,
    "monitor_alert_publish_stream": streams.monitor_alert_publish_stream,
    "running_level_totals": streams.running_level_totals,
    "alert_counts_per_window": streams.alert_counts_per_window,
    "topic_rates_per_minute": streams.topic_rates_per_minute,
    "archive_stream": streams.archive_stream,
    "metric_config_stream": streams.metric_config_stream,
    # Archive
    "parse_archive_documents": archiving.parse_archive_documents,
    "route_archive_collections": archiving.route_archive_collections,
    "archive_collection_counts": archiving.archive_collection_counts,
    "unrouted_messages": archiving.unrouted_messages,
    "archive_log_lines": archiving.archive_log_lines,
    "malformed_payloads": archiving.malformed_payloads,
    "repeated_messages": archiving.repeated_messages,
    # Registries
    "load_patient_registry": registries.load_patient_registry,
    "load_device_registry": registries.load_device_registry,
    "initialize_registries": registries.initialize_registries,
    "duplicate_patient_keys": registries.duplicate_patient_keys,
    "duplicate_device_keys": registries.duplicate_device_keys,
    "invalid_patient_rows": registries.invalid_patient_rows,
    "device_roster_orphans": registries.device_roster_orphans,
    "derive_device_registry": registries.derive_device_registry,
    "upsert_device_registry": registries.upsert_device_registry,
    "export_patients_csv": registries.export_patients_csv,
    "export_devices_csv": registries.export_devices_csv,
    "load_counts": registries.load_counts,
    # Replay
    "replay_readings_publish": replaying.replay_readings_publish,
    "number_replay_rows": replaying.number_replay_rows,
    "inject_canaries": replaying.inject_canaries,
    "route_replay_topics": replaying.route_replay_topics,
    "encode_replay_messages": replaying.encode_replay_messages,
    "replay_log_lines": replaying.replay_log_lines,
    "replay_message_counts": replaying.replay_message_counts,
    "export_readings_csv": replaying.export_readings_csv,
    "grade_replay_readings": replaying.grade_replay_readings,
    "replay_monitor_archive_chain": replaying.replay_monitor_archive_chain,
}
