"""Check every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from tests.compare import assert_matches_sql
from threadlens.queries import (
    assignment,
    dumps,
    evaluation,
    feed,
    fits,
    jobs,
    languages,
    points,
    quality,
    sketches,
    streams,
    summaries,
    threads,
)

SQL_BY_QUERY = {
    jobs.cluster_dump_from_centres: jobs.CLUSTER_DUMP_FROM_CENTRES_SQL,
    jobs.cluster_report: jobs.FITTED_CLUSTER_REPORT_SQL,
    jobs.release_cluster_model: jobs.RELEASE_HISTORY_SQL,
    jobs.build_point_table: jobs.QUESTION_POINTS_SQL,
    jobs.resume_kmeans_fit: jobs.RESUME_KMEANS_FIT_SQL,
    jobs.label_questions_with_clusters: jobs.LABELLED_QUESTIONS_SQL,
    dumps.scan_lines: dumps.SCAN_LINES_SQL,
    dumps.parse_postings: dumps.PARSED_POSTINGS_SQL,
    dumps.ingest_posting_dump: dumps.PARSED_POSTINGS_SQL,
    dumps.quarantine_malformed_lines: dumps.MALFORMED_LINES_SQL,
    dumps.repair_posting_dump: dumps.REPAIRED_LINES_SQL,
    dumps.dump_line_accounting: dumps.DUMP_LINE_ACCOUNTING_SQL,
    quality.validate_postings: quality.VALIDATE_POSTINGS_SQL,
    quality.vector_count_check: quality.VECTOR_COUNT_CHECK_SQL,
    quality.check_run_settings: quality.CHECK_RUN_SETTINGS_SQL,
    quality.repeated_posting_ids: quality.REPEATED_POSTING_IDS_SQL,
    quality.orphan_answers: quality.ORPHAN_ANSWERS_SQL,
    quality.unknown_tags: quality.UNKNOWN_TAGS_SQL,
    quality.broken_accepted_links: quality.BROKEN_ACCEPTED_LINKS_SQL,
    threads.select_questions: threads.SELECT_QUESTIONS_SQL,
    threads.select_answers: threads.SELECT_ANSWERS_SQL,
    threads.join_answers: threads.JOIN_ANSWERS_SQL,
    threads.group_threads: threads.GROUP_THREADS_SQL,
    threads.high_score: threads.THREAD_HIGH_SCORES_SQL,
    threads.question_high_scores: threads.QUESTION_HIGH_SCORES_SQL,
    threads.unanswered_questions: threads.UNANSWERED_QUESTIONS_SQL,
    threads.top_answers_per_question: threads.TOP_ANSWERS_PER_QUESTION_SQL,
    threads.accepted_versus_best: threads.ACCEPTED_VERSUS_BEST_SQL,
    threads.thread_size_profile: threads.THREAD_SIZE_PROFILE_SQL,
    points.encode_language: points.ENCODE_LANGUAGE_SQL,
    points.vectorize: points.VECTORIZE_SQL,
    points.decode_language: points.DECODE_LANGUAGE_SQL,
    languages.language_answer_profile: languages.LANGUAGE_ANSWER_PROFILE_SQL,
    languages.top_questions_per_language: languages.TOP_QUESTIONS_PER_LANGUAGE_SQL,
    languages.high_score_histogram: languages.HIGH_SCORE_HISTOGRAM_SQL,
    languages.high_score_percentile_rank: languages.HIGH_SCORE_PERCENTILE_RANK_SQL,
    languages.question_answer_score_correlation: languages.SCORE_CORRELATION_SQL,
    languages.derive_vocabulary: languages.DERIVE_VOCABULARY_SQL,
    assignment.point_centre_distances: assignment.POINT_CENTRE_DISTANCES_SQL,
    assignment.squared_distance: assignment.COORDINATE_DISTANCES_SQL,
    assignment.assign_clusters: assignment.ASSIGN_CLUSTERS_SQL,
    assignment.assign_clusters_large_k: assignment.ASSIGN_CLUSTERS_LARGE_K_SQL,
    assignment.cluster_means: assignment.CLUSTER_MEANS_SQL,
    assignment.carry_forward_centroids: assignment.CARRY_FORWARD_CENTROIDS_SQL,
    assignment.centroid_shift: assignment.CENTROID_SHIFT_SQL,
    assignment.kmeans_step: assignment.KMEANS_STEP_SQL,
    summaries.cluster_language_counts: summaries.CLUSTER_LANGUAGE_COUNTS_SQL,
    summaries.dominant_language: summaries.DOMINANT_LANGUAGE_SQL,
    summaries.dominant_share: summaries.DOMINANT_SHARE_SQL,
    summaries.cluster_size: summaries.CLUSTER_SIZE_SQL,
    summaries.cluster_median: summaries.CLUSTER_MEDIAN_SQL,
    summaries.rank_clusters: summaries.RANK_CLUSTERS_SQL,
    summaries.cluster_summary: summaries.CLUSTER_SUMMARY_SQL,
    summaries.cluster_report_text: summaries.CLUSTER_REPORT_TEXT_SQL,
    fits.kmeans_fit: fits.KMEANS_FIT_SQL,
    fits.kmeans_trace: fits.KMEANS_TRACE_SQL,
    fits.kmeans_best_restart: fits.KMEANS_BEST_RESTART_SQL,
    fits.kmeans_elbow_sweep: fits.KMEANS_ELBOW_SWEEP_SQL,
    fits.spread_sweep: fits.SPREAD_SWEEP_SQL,
    fits.kmeans_per_language: fits.KMEANS_PER_LANGUAGE_SQL,
    fits.kmedians_fit: fits.KMEDIANS_FIT_SQL,
    evaluation.cluster_compactness: evaluation.CLUSTER_COMPACTNESS_SQL,
    evaluation.cluster_exemplars_and_outliers: evaluation.EXEMPLARS_AND_OUTLIERS_SQL,
    evaluation.compare_clusterings: evaluation.COMPARE_CLUSTERINGS_SQL,
    sketches.approx_heavy_threads: sketches.HEAVY_THREADS_SQL,
    feed.merge_posting_feed: feed.MERGED_POSTINGS_SQL,
    feed.refresh_point_table: feed.POINT_CHANGES_SQL,
    feed.cluster_migration: feed.CLUSTER_MIGRATION_SQL,
    feed.backfill_cluster_history: feed.CLUSTER_HISTORY_SQL,
    feed.refit_after_feed: feed.REFIT_AFTER_FEED_SQL,
    streams.stream_ingest_dump: streams.LOAD_AUDIT_SQL,
    streams.stream_high_scores: streams.CURRENT_HIGH_SCORES_SQL,
    streams.stream_cluster_totals: streams.CLUSTER_TOTALS_SQL,
    streams.stream_latest_postings: streams.LATEST_POSTINGS_SQL,
    streams.stream_cluster_summary: streams.LIVE_SUMMARY_SQL,
    streams.stream_daily_activity: streams.DAILY_ACTIVITY_SQL,
    streams.stream_first_answer_wait: streams.FIRST_ANSWER_WAIT_SQL,
}

LARGE_JOIN_QUERIES = (
    jobs.build_point_table,
    quality.repeated_posting_ids,
    quality.orphan_answers,
    quality.broken_accepted_links,
    threads.join_answers,
    threads.group_threads,
    threads.accepted_versus_best,
    languages.high_score_percentile_rank,
    feed.merge_posting_feed,
    feed.refresh_point_table,
)

SENSITIVE_TO_EMPTY_INPUT = (
    jobs.cluster_dump_from_centres,
    dumps.repair_posting_dump,
    quality.validate_postings,
    quality.vector_count_check,
    quality.check_run_settings,
    languages.language_answer_profile,
    assignment.kmeans_step,
    summaries.cluster_report_text,
    fits.kmeans_fit,
    fits.kmeans_best_restart,
    fits.kmeans_elbow_sweep,
    fits.spread_sweep,
    streams.stream_ingest_dump,
    streams.stream_cluster_totals,
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(SQL_BY_QUERY)
def test_query_matches_sql(spark, site, query):
    assert_matches_sql(query(spark, site), site, SQL_BY_QUERY[query])


@parametrize_queries(LARGE_JOIN_QUERIES)
@pytest.mark.usefixtures("no_broadcasts")
def test_query_matches_sql_without_broadcast_joins(spark, odd_site, query):
    assert_matches_sql(query(spark, odd_site), odd_site, SQL_BY_QUERY[query])


@parametrize_queries(SENSITIVE_TO_EMPTY_INPUT)
def test_query_matches_sql_on_empty_tables(spark, empty_site, query):
    assert_matches_sql(query(spark, empty_site), empty_site, SQL_BY_QUERY[query])
