"""Registry of all jobs by name, used by the CLI."""

from tidemart.plans.behaviour import audience, devices, identity, search, sessions
from tidemart.plans.dimensions import catalog, history, products, reload, sync
from tidemart.plans.facts import (
    backfill,
    corrections,
    interactions,
    logs,
    mirrors,
    order_lines,
    orders,
    payments,
    routing,
    visitors,
)
from tidemart.plans.live import live_orders, live_traffic
from tidemart.plans.metrics import (
    export,
    interest,
    lateness,
    live_names,
    restatement,
    sales,
    traffic,
    users,
)
from tidemart.plans.models import demand, propensity, ratings, recommendations, segments
from tidemart.plans.quality import (
    changes,
    deliveries,
    errors,
    mismatches,
    orphans,
    quarantine,
)
from tidemart.plans.reports import assortment, customers, revenue
from tidemart.plans.runs import engagement, takings, trade_side, traffic_side

# Maps each streaming job to the function that starts its query without blocking.
_STREAMING_JOBS = {
    sync.dim_sync: sync.start_dim_sync,
    logs.log_split: logs.start_log_split,
    logs.log_deduplication: logs.start_log_deduplication,
    routing.fact_routing: routing.start_fact_routing,
    interactions.comment_facts: interactions.start_comment_facts,
    interactions.cart_add_facts: interactions.start_cart_add_facts,
    order_lines.order_detail_facts: order_lines.start_order_detail_facts,
    order_lines.order_detail_changelog: order_lines.start_order_detail_changelog,
    payments.payment_success_facts: payments.start_payment_success_facts,
    payments.payment_timeouts: payments.start_payment_timeouts,
    orders.order_lifecycle: orders.start_order_lifecycle,
    orders.order_cancel_facts: orders.start_order_cancel_facts,
    orders.refund_facts: orders.start_refund_facts,
    mirrors.order_feed_compaction: mirrors.start_order_feed_compaction,
    mirrors.source_table_mirror: mirrors.start_source_table_mirror,
    corrections.order_amount_corrections: corrections.start_order_amount_corrections,
    traffic.traffic_window: traffic.start_traffic_window,
    traffic.home_detail_window: traffic.start_home_detail_window,
    users.login_window: users.start_login_window,
    users.register_window: users.start_register_window,
    users.cart_user_window: users.start_cart_user_window,
    users.buyer_window: users.start_buyer_window,
    interest.keyword_window: interest.start_keyword_window,
    interest.trending_skus: interest.start_trending_skus,
    sales.sku_order_window: sales.start_sku_order_window,
    sales.province_order_window: sales.start_province_order_window,
    sales.running_daily_sales: sales.start_running_daily_sales,
    live_names.sku_order_window_live_dims: live_names.start_sku_order_window_live_dims,
    lateness.page_window_with_lateness: lateness.start_page_window_with_lateness,
    devices.device_gap_sessions: devices.start_device_gap_sessions,
    devices.bounce_events: devices.start_bounce_events,
    devices.device_burst_alerts: devices.start_device_burst_alerts,
}

_WATERMARKED_JOBS = {
    live_traffic.live_traffic_window: live_traffic.start_live_traffic_window,
    live_orders.live_order_details: live_orders.start_live_order_details,
}

_LAYERED_JOBS = (
    trade_side.trade_warehouse_run,
    trade_side.shop_sales_run,
    traffic_side.traffic_warehouse_run,
    engagement.engagement_warehouse_run,
    takings.paid_lines_topic_run,
)

_BATCH_JOBS = (
    catalog.dim_table_lifecycle,
    products.sku_dimension_wide,
    history.sku_history,
    history.order_price_as_of,
    reload.dim_reload_diff,
    routing.routing_rules_current,
    backfill.fact_rule_backfill,
    visitors.device_first_visit,
    export.metric_json_export,
    lateness.lateness_tradeoff,
    restatement.late_day_restatement,
    sessions.channel_session_report,
    sessions.page_transitions,
    sessions.display_click_through,
    sessions.sku_browse_rank,
    sessions.page_conversion_chance,
    search.search_phrase_keywords,
    search.top_keywords_daily,
    search.frequent_search_phrases,
    search.keyword_smart_segmentation,
    search.sentence_search_keywords,
    search.lexicon_candidates,
    audience.rolling_visitors_approx,
    audience.channel_overlap_approx,
    audience.dwell_time_quantiles,
    identity.identity_clusters,
    revenue.category_sales_rollup,
    revenue.top_skus_per_category,
    revenue.brand_repurchase,
    revenue.promotion_subsidy,
    revenue.coupon_redemption,
    assortment.sku_engagement,
    assortment.basket_rules,
    assortment.stock_cover,
    customers.conversion_funnel,
    customers.registration_retention,
    customers.search_order_attribution,
    customers.user_activity_summary,
    customers.abandoned_carts,
    customers.sales_by_age_group,
    quarantine.log_quarantine,
    quarantine.change_quarantine,
    changes.column_change_log,
    changes.change_gap_audit,
    changes.change_field_profile,
    mismatches.order_reconciliation,
    mismatches.order_join_misses,
    orphans.dimension_orphans,
    deliveries.topic_freshness,
    deliveries.traffic_anomalies,
    errors.app_error_rates,
    propensity.purchase_propensity,
    recommendations.sku_recommendations,
    segments.customer_segments,
    ratings.comment_rating_model,
    demand.sku_demand_forecast,
)

JOBS = {
    job.__name__: job
    for job in (*_STREAMING_JOBS, *_WATERMARKED_JOBS, *_LAYERED_JOBS, *_BATCH_JOBS)
}
STREAM_STARTERS = {
    job.__name__: start_fn
    for job, start_fn in (_STREAMING_JOBS | _WATERMARKED_JOBS).items()
}
# Streaming jobs that never drop late records.
EXACT_STREAMS = tuple(job.__name__ for job in (*_STREAMING_JOBS, *_LAYERED_JOBS))
