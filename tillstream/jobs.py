"""Registry of jobs, keyed by name. Each job takes ``(spark, data_dir)``."""

from tillstream.plans.audits import arrivals, topic
from tillstream.plans.behaviour import affinity, audience, funnel, outcomes, visits
from tillstream.plans.budgets import revenue_plans
from tillstream.plans.catalog import history, products
from tillstream.plans.housekeeping import loading, raw_table, replay, retention, upkeep
from tillstream.plans.marts import builds, corrections, merges
from tillstream.plans.models import forecast, propensity, recommendations, segments
from tillstream.plans.monitoring import counters, dashboard, scraping
from tillstream.plans.navigation import links, paths
from tillstream.plans.reports import sales, stored, traffic, workbench
from tillstream.streaming import (
    drills,
    ingest,
    live_alerts,
    live_carts,
    live_events,
    live_visits,
    publish,
    telemetry,
)

JOBS = {
    job.__name__: job
    for job in (
        ingest.ingest_topic_to_raw,
        ingest.ingest_rejects,
        ingest.topic_to_warehouse,
        ingest.stream_daily_events_summary,
        ingest.stream_category_stats,
        ingest.stream_brand_stats,
        ingest.stream_conversion_funnel,
        drills.ingest_resume_after_stop,
        drills.ingest_retry_failed_write,
        telemetry.ingest_stage_counters,
        telemetry.ingest_progress_metrics,
        publish.publish_actions_to_topic,
        publish.actions_to_warehouse,
        live_events.stream_dedupe_events,
        live_events.stream_sliding_traffic,
        live_visits.stream_visits,
        live_carts.stream_open_carts,
        live_carts.stream_cart_to_checkout,
        live_alerts.stream_lag_alerts,
        builds.daily_events_summary,
        builds.category_stats,
        builds.brand_stats,
        builds.conversion_funnel,
        merges.merge_daily_increments,
        merges.merge_category_increments,
        merges.merge_brand_increments,
        merges.merge_funnel_increments,
        merges.monthly_unique_users,
        merges.funnel_conversion_rates,
        corrections.upsert_late_events,
        corrections.rebuild_mart_days,
        corrections.mart_reconciliation,
        retention.raw_retention_90d,
        retention.metrics_retention_15d,
        retention.marts_survive_retention,
        raw_table.compact_raw_table,
        raw_table.raw_json_lines_export,
        raw_table.dedupe_raw_events,
        loading.load_json_lines,
        replay.replay_rejects,
        upkeep.warehouse_upkeep,
        upkeep.erase_users,
        stored.warehouse_period_report,
        counters.received_rate,
        counters.sent_rate,
        counters.stage_loss_hourly,
        dashboard.errors_total,
        dashboard.consumer_lag_total,
        dashboard.health_snapshot,
        scraping.scrape_to_samples,
        scraping.scrape_to_dashboard,
        scraping.metrics_exposition,
        scraping.scrape_gaps,
        scraping.target_uptime,
        topic.topic_partition_audit,
        topic.payload_field_profile,
        arrivals.arrival_delay_quantiles,
        arrivals.heavy_users,
        products.catalog_flatten,
        products.catalog_by_category,
        products.denormalise_products,
        history.catalog_audit,
        history.price_history,
        revenue_plans.upload_import,
        revenue_plans.upload_refusals,
        revenue_plans.upload_plan_upsert,
        revenue_plans.plan_vs_actual,
        workbench.adhoc_sql_brand_share,
        workbench.templated_sql_report,
        sales.revenue_rollup,
        sales.brand_revenue_trend,
        sales.top_products_per_category,
        traffic.traffic_heatmap,
        traffic.traffic_anomalies,
        visits.daily_session_summary,
        visits.sessionize_visits,
        visits.landing_page_bounces,
        funnel.ordered_user_funnel,
        outcomes.cart_abandonment,
        outcomes.purchase_attribution,
        outcomes.top_search_queries,
        outcomes.wishlist_conversion,
        audience.active_users,
        audience.cohort_retention,
        audience.user_profiles,
        affinity.co_viewed_products,
        affinity.brand_audience_overlap,
        links.page_flows,
        links.page_rank,
        links.click_depth,
        paths.checkout_reach_probability,
        propensity.purchase_propensity,
        recommendations.product_recommendations,
        segments.user_segments,
        forecast.traffic_forecast,
    )
}
