"""Registry of the jobs that run on a table folder with their default parameters, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (
    analytics,
    catalog,
    deletes,
    facts,
    ingest,
    integrity_jobs,
    maintenance,
    reports,
    search,
    social,
    threads,
)

Job = Callable[[SparkSession, str], DataFrame]

# Jobs that change nothing when blocked and return what blocks them; any row means failure.
REFUSING_JOBS = frozenset({"delete_restrict"})


def registry() -> dict[str, Job]:
    """Job name -> function of (spark, root) using each job's default parameters."""
    jobs: dict[str, Job] = {
        "report_catalog_filter": reports.catalog_filter,
        "report_revenue_by_location": reports.revenue_by_location,
        "report_revenue_all_stores": reports.revenue_all_stores,
        "report_top_participants": reports.top_participants,
        "report_category_by_year": reports.category_by_year,
        "report_top_staff": reports.top_staff,
        "report_top_items": reports.top_items,
        "report_recency": reports.recency,
        "report_longest_gap": reports.longest_gap,
        "report_longest_gap_all_actors": reports.longest_gap_all_actors,
    }
    for name in ("overdue_rentals", "renter_lifetime_value", "monthly_revenue_by_store",
                 "film_utilization", "renters_sharing_email", "longest_rental_gap",
                 "latest_payment_per_renter", "first_rental_per_renter", "films_never_rented",
                 "unpaid_rentals", "payment_rental_mismatch", "category_revenue",
                 "staff_monthly_revenue", "actor_coappearance_pairs", "films_matching_pairs",
                 "people_directory", "renter_recency", "store_running_revenue",
                 "rating_mix_by_store", "store_inventory_turnover", "late_returns_by_store",
                 "actor_revenue", "renter_cohort_retention", "payment_refund_summary",
                 "comment_activity_by_post", "approx_distinct_renters",
                 "approx_rental_hours_quantiles", "approx_top_films_per_month"):
        jobs[name] = getattr(analytics, name)
    for name in ("check_not_null", "check_primary_key", "check_unique", "check_foreign_key",
                 "check_predicate", "check_column_types", "validate_tables"):
        jobs[name] = getattr(integrity_jobs, name)
    for name in ("comment_thread_depth", "comment_thread_sizes", "delete_cascade_tree"):
        jobs[name] = getattr(threads, name)
    for name in ("delete_cascade", "delete_inactive_renters", "delete_set_null", "delete_restrict"):
        jobs[name] = getattr(deletes, name)
    for name in ("truncate_table", "create_table_as", "dedupe_payments", "compact_table",
                 "table_footprint", "backfill_nulls", "add_audit_column", "load_rental_schema"):
        jobs[name] = getattr(maintenance, name)
    for name in ("ingest_rental_feed", "ingest_payment_feed", "load_film_catalog",
                 "ingest_comment_export"):
        jobs[name] = getattr(ingest, name)
    for name in ("build_rental_facts", "store_peak_days", "staff_store_mismatch", "film_demand_by_category_month",
                 "copy_idle_periods", "reconcile_unlinked_payments", "store_copies_out_daily"):
        jobs[name] = getattr(facts, name)
    for name in ("home_timelines", "follow_suggestions", "load_social_schema", "social_delete_user",
                 "merge_duplicate_accounts", "account_influence"):
        jobs[name] = getattr(social, name)
    jobs["build_film_documents"] = search.build_film_documents
    jobs["stock_new_films"] = catalog.stock_new_films
    return jobs
