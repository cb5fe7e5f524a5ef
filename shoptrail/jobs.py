"""Registry of the jobs available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.plans.catalog import affinity, rankings
from shoptrail.plans.graphs import accounts, navigation, products
from shoptrail.plans.journeys import pages, purchases, searches
from shoptrail.plans.loading import backfill, merges, quality, uploads, values
from shoptrail.plans.models import (
    behaviour,
    embeddings,
    forecast,
    keywords,
    lookalikes,
    propensity,
    tastes,
)
from shoptrail.plans.sessions import records, robots, rollups, traffic
from shoptrail.plans.sketches import audiences, distributions
from shoptrail.plans.tasks import lift, matching, nightly, params, reports, runs
from shoptrail.plans.users import activity, directory, erasure, history, retention
from shoptrail.streaming import boards, ingest, sessions

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        matching.action_date_range,
        matching.filtered_sessions,
        matching.filtered_actions,
        matching.task_filter_attrition,
        params.task_params,
        reports.session_aggr_stat,
        reports.top_categories,
        reports.top_sessions,
        reports.top_session_detail,
        reports.extract_quota,
        reports.session_random_extract,
        reports.session_detail_extract,
        runs.run_task,
        runs.run_all_tasks,
        runs.task_results_to_database,
        lift.task_category_lift,
        nightly.raw_to_task_reports,
        records.session_archive_import,
        records.session_archive_set_field,
        records.session_record_export,
        robots.suspect_robot_sessions,
        robots.robot_rank_distortion,
        rollups.session_rollup,
        rollups.session_with_user,
        rollups.session_profile_as_of,
        rollups.session_category_clicks,
        traffic.session_length_histogram,
        traffic.hourly_session_count,
        traffic.peak_concurrent_sessions,
        traffic.segment_session_cube,
        affinity.category_pair_affinity,
        affinity.products_ordered_together,
        affinity.frequent_category_sets,
        rankings.category_ranking,
        rankings.daily_top_categories,
        rankings.city_top_categories,
        rankings.category_top_products,
        rankings.category_today_vs_yesterday,
        pages.page_transitions,
        pages.page_entry_exit,
        pages.top_page_paths,
        purchases.session_funnel,
        purchases.category_conversion,
        purchases.order_payment_delay,
        purchases.category_repeat_orders,
        searches.search_term_report,
        searches.order_keyword_attribution,
        searches.search_refinements,
        searches.search_spelling_corrections,
        activity.user_activity_summary,
        activity.user_visits_by_gap,
        directory.user_info_page,
        retention.user_retention_cohorts,
        retention.rolling_active_users,
        history.user_profile_history,
        erasure.deleted_user_erasure,
        backfill.daily_category_backfill,
        merges.user_info_merge,
        merges.session_incremental_merge,
        quality.action_cleanse,
        quality.action_quality_report,
        uploads.upload_ingest,
        uploads.upload_first_action,
        uploads.upload_clock_offset,
        values.action_time_normalize,
        values.id_list_cleanup,
        values.flatten_map_filter,
        audiences.approx_daily_audience,
        audiences.approx_category_reach,
        audiences.approx_category_overlap,
        distributions.approx_session_quantiles,
        distributions.approx_heavy_keywords,
        accounts.linked_user_groups,
        navigation.page_click_depth,
        navigation.page_order_probability,
        products.product_click_rank,
        products.product_communities,
        behaviour.session_behaviour_clusters,
        behaviour.session_anomaly_scores,
        embeddings.product_embeddings,
        keywords.keyword_category_classifier,
        propensity.session_order_propensity,
        propensity.user_return_prediction,
        tastes.user_age_estimate,
        tastes.user_category_recommendations,
        lookalikes.lookalike_users,
        forecast.category_click_forecast,
        boards.stream_top_categories,
        boards.stream_trending_keywords,
        boards.stream_hourly_city_traffic,
        ingest.stream_upload_ingest,
        ingest.stream_action_dedup,
        sessions.stream_session_rollup,
        sessions.stream_session_aggr_stat,
        sessions.stream_unpaid_orders,
    )
}
