"""Registry of all jobs and queries, keyed by their CLI names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lyceum.plans import compaction, warehouse
from lyceum.plans.changelog import exam_upserts, facts, landing, routing
from lyceum.plans.dimensions import (
    backfill,
    exam_lookups,
    invalidation,
    releases,
    sync,
    users,
)
from lyceum.plans.exams import (
    answer_check,
    copying,
    course_stats,
    dedupe,
    difficulty,
    paper_scores,
    question_review,
    question_stats,
    regrades,
    results,
    score_repair,
)
from lyceum.plans.learners import (
    activity,
    dropout,
    erasure,
    feedback,
    identity,
    preparation,
    recommendations,
    segments,
)
from lyceum.plans.quality import drift, keys, late_rows, migration, raw_lines, rejects
from lyceum.plans.traffic import (
    audience,
    errors,
    first_visits,
    journeys,
    legacy_split,
    searches,
    split,
    visits,
)
from lyceum.plans.video import chapter_stats, coverage, dashboard, paths, plays, reach
from lyceum.streaming.job import Job

# Streaming jobs read their inputs incrementally and resume from their checkpoints.
STREAMING_JOBS: dict[str, Callable[[Job], object]] = {
    "all": warehouse.run_all,
    **warehouse.DETAIL_JOBS,
    **warehouse.SUMMARY_JOBS,
    "raw_lines": raw_lines.quarantine_raw_lines,
    "change_log_landing": landing.land_change_log,
    "change_routing": routing.route_changes,
    "exam_upserts": exam_upserts.publish_exam_upserts,
    "dimension_backfill": backfill.backfill_dimension,
    "dimension_releases": releases.publish_dimensions,
    "course_feedback": feedback.track_course_feedback,
    "current_papers": exam_lookups.attach_current_papers,
    "regrades": regrades.track_regrades,
    "exam_dedupe": dedupe.dedupe_exams,
    "answer_check": answer_check.check_exam_answers,
    "visits": visits.publish_visits,
    "error_bursts": errors.alert_on_error_bursts,
    "video_reports": compaction.store_video_feed,
    "play_marks": plays.publish_play_marks,
    "trending_videos": dashboard.publish_trending_videos,
    "viewers_today": dashboard.track_viewers_today,
    "legacy_dimension_sync": sync.sync_legacy_dimensions,
    "legacy_visitor_flags": first_visits.publish_legacy_flags,
    "legacy_traffic_split": legacy_split.split_legacy_traffic,
    "legacy_question_stats": question_stats.publish_legacy_question_stats,
    "legacy_course_exams": course_stats.publish_legacy_course_exams,
    "legacy_chapter_viewing": chapter_stats.publish_legacy_chapter_viewing,
}

# Batch jobs read their inputs in full and are safe to rerun at any time.
BATCH_JOBS: dict[str, Callable[[Job], object]] = {
    "course_exam_backfill": course_stats.backfill_course_exams,
    "chapter_viewing_backfill": chapter_stats.backfill_chapter_viewing,
    "local_question_stats": question_stats.backfill_local_question_stats,
    "paper_score_repair": score_repair.repair_paper_scores,
    "late_rows": late_rows.collect_late_rows,
    "devices": first_visits.rebuild_devices,
    "user_merge": users.merge_users,
    "user_history": users.build_user_history,
    "user_export": users.export_users,
    "erasure": erasure.erase_closed_accounts,
    "wide_exams": exam_lookups.widen_exams,
    "stale_keys": invalidation.publish_stale_keys,
    "viewer_sketches": reach.store_viewer_sketches,
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        warehouse.warehouse_run_all,
        compaction.feed_compaction_job,
        exam_upserts.exam_upsert_feed,
        facts.exam_paper_fact_job,
        facts.exam_question_fact_job,
        landing.change_log_landing,
        routing.routed_change_feeds,
        backfill.dim_backfill_job,
        exam_lookups.exam_wide_lookup,
        exam_lookups.exam_lookup_fresh_stream,
        invalidation.cache_invalidation_keys,
        releases.dim_publish_job,
        sync.dim_sync_job,
        sync.dim_sync_as_coded,
        users.user_dim_merge,
        users.user_dim_export,
        users.user_dim_history,
        answer_check.exam_answers_join_stream,
        copying.answer_copy_suspects,
        course_stats.course_exam_job,
        course_stats.course_exam_as_coded,
        course_stats.course_exam_from_raw,
        dedupe.exam_dedupe_stream,
        difficulty.question_difficulty_fit,
        difficulty.answer_correctness_model,
        paper_scores.paper_score_job,
        question_review.question_item_analysis,
        question_review.question_top_wrong_answers,
        question_stats.question_stats_job,
        question_stats.question_stats_as_coded,
        question_stats.question_stats_local_day,
        regrades.paper_score_regrade_stream,
        results.exam_retake_summary,
        results.paper_learner_ranks,
        results.approx_exam_quantiles,
        score_repair.paper_score_late_repair,
        activity.course_daily_overview,
        activity.learner_course_progress,
        activity.learner_study_streaks,
        dropout.learner_dropout_model,
        erasure.learner_erasure_job,
        feedback.course_feedback_job,
        identity.visitor_identity_groups,
        preparation.watch_time_before_exam,
        recommendations.related_courses,
        recommendations.course_recommendations,
        segments.learner_segments,
        drift.config_drift_audit,
        keys.missing_dimension_keys,
        keys.approx_hot_keys,
        late_rows.late_fact_rows,
        late_rows.change_log_lateness,
        migration.legacy_differences,
        raw_lines.raw_line_quarantine,
        rejects.summary_rejects,
        audience.traffic_channel_daily,
        audience.new_device_retention,
        errors.app_version_health,
        errors.error_burst_stream,
        first_visits.new_visitor_flag_as_coded,
        first_visits.device_first_days,
        journeys.page_transitions,
        journeys.purchase_funnel,
        journeys.display_click_through,
        legacy_split.traffic_split_as_coded,
        searches.search_keywords_daily,
        searches.search_keywords_segmented,
        searches.search_feed_keywords,
        split.traffic_split_job,
        visits.visit_sessions_stream,
        chapter_stats.chapter_video_job,
        chapter_stats.chapter_video_as_coded,
        chapter_stats.chapter_video_from_raw,
        coverage.video_completion,
        coverage.video_dropoff_curve,
        coverage.video_peak_concurrency,
        dashboard.trending_videos_stream,
        dashboard.viewers_today_stream,
        paths.video_path_rank,
        plays.video_play_marks_stream,
        reach.video_catalog_rollup,
        reach.course_rolling_viewers,
        reach.approx_chapter_viewers,
    )
}
