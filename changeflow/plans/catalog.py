"""Every job by name, for command-line runs and tests."""

from __future__ import annotations

from changeflow.plans import activity, consumer, dashboard, feed, gold, live, models, periods, topic, traffic

JOBS = {
    # Topic, Bronze, Silver and quarantine
    "bronze_ingest": topic.bronze_ingest,
    "silver_refine": topic.silver_refine,
    "corrupt_records": topic.corrupt_records,
    "partition_summary": topic.partition_summary,
    "hot_keys": topic.hot_keys,
    "duplicate_deliveries": topic.duplicate_deliveries,
    "schema_drift_fields": topic.schema_drift_fields,
    "title_variants": topic.title_variants,
    "dedupe_events": topic.dedupe_events,
    "ingestion_latency": topic.ingestion_latency,
    "late_events": topic.late_events,
    # Gold partials, merges, rankings and dashboard answers
    "dashboard_page": dashboard.dashboard_page,
    "stored_dashboard_page": dashboard.stored_page,
    "gold_article_partials": gold.gold_article_partials,
    "gold_namespace_partials": gold.gold_namespace_partials,
    "gold_host_partials": gold.gold_host_partials,
    "gold_minute_partials": gold.gold_minute_partials,
    "article_totals": gold.article_totals,
    "host_totals": gold.host_totals,
    "namespace_metrics": gold.namespace_metrics,
    "article_edits_only": gold.article_edits_only,
    "language_code_counts": gold.language_code_counts,
    "top_articles": gold.top_articles,
    "top_languages": gold.top_languages,
    "language_share": gold.language_share,
    "top_articles_by_host": gold.top_articles_by_host,
    "batch_article_ranking": gold.batch_article_ranking,
    "dashboard_kpis": gold.dashboard_kpis,
    "has_data": gold.has_data,
    "article_preview": gold.article_preview,
    "metrics_preview": gold.metrics_preview,
    "host_preview": gold.host_preview,
    "minute_revisions": gold.minute_revisions,
    "host_daily_rollup": gold.host_daily_rollup,
    "gold_compaction": gold.gold_compaction,
    "gold_backfill": gold.gold_backfill,
    # Traffic over time
    "host_minute_traffic": traffic.host_minute_traffic,
    "hourly_namespace_traffic": traffic.hourly_namespace_traffic,
    "minute_traffic_by_type": traffic.minute_traffic_by_type,
    "new_pages_by_host_hour": traffic.new_pages_by_host_hour,
    "event_time_minute_counts": traffic.event_time_minute_counts,
    "traffic_series": traffic.traffic_series,
    "traffic_series_filled": traffic.traffic_series_filled,
    "traffic_spikes": traffic.traffic_spikes,
    "sliding_hot_articles": traffic.sliding_hot_articles,
    "burst_articles": traffic.burst_articles,
    # Editors, pages, revisions, latency and estimates
    "bot_share_by_host": activity.bot_share_by_host,
    "revert_rate_by_host": activity.revert_rate_by_host,
    "edit_wars": activity.edit_wars,
    "log_actions": activity.log_actions,
    "net_growth_by_article": activity.net_growth_by_article,
    "editor_leaderboard": activity.editor_leaderboard,
    "anonymous_edit_share": activity.anonymous_edit_share,
    "patrol_backlog": activity.patrol_backlog,
    "editor_sessions": activity.editor_sessions,
    "co_edit_components": activity.co_edit_components,
    "revision_chains": activity.revision_chains,
    "revision_chain_breaks": activity.revision_chain_breaks,
    "latency_by_host": activity.latency_by_host,
    "approx_latency_quantiles": activity.approx_latency_quantiles,
    "approx_size_change_quantiles": activity.approx_size_change_quantiles,
    "approx_distinct_editors": activity.approx_distinct_editors,
    "approx_unique_articles": activity.approx_unique_articles,
    "approx_top_articles": activity.approx_top_articles,
    # Feed captures
    "capture_payloads": feed.capture_payloads,
    "admission_rejects": feed.admission_rejects,
    "admission_counts": feed.admission_counts,
    "feed_admission": feed.feed_admission,
    "captures_to_gold": feed.captures_to_gold,
    # Consumer logs
    "batch_report": consumer.batch_report,
    "batch_latency": consumer.batch_latency,
    "partition_lag": consumer.partition_lag,
    "resume_after_stop": consumer.resume_after_stop,
    # Streaming queries
    "live_article_ranking": live.live_article_ranking,
    "windowed_edit_counts_watermark": live.windowed_edit_counts_watermark,
    "streamed_article_totals": live.streamed_article_totals,
    "live_medallion": live.live_medallion,
    "page_current_state": live.page_current_state,
    "retract_unflagged_bots": gold.retract_unflagged_bots,
    "text_size_by_host_hour": activity.text_size_by_host_hour,
    "watchlist_digest": activity.watchlist_digest,
    "period_kpis": periods.period_kpis,
    "period_top_articles": periods.period_top_articles,
    # Models
    "bot_classifier": models.bot_classifier,
    "traffic_forecast": models.traffic_forecast,
    "page_suggestions": models.page_suggestions,
}
