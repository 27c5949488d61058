"""Data quality reports for the export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from starmart.operators.ranking import first_n_by_key
from starmart.operators.reshape import union_with_labels, union_all
from starmart.plans.dimensions import build_user_profiles
from starmart.plans.staging import explode_friend_edges, staged_reviews, stage_tips
from starmart.quality import consistency, constraints, plausibility, profiling
from starmart.schemas.attributes import ATTRIBUTES
from starmart.schemas.warehouse import DIM_BUSINESS, DIM_LOCATION, DIM_USER
from starmart.sources.export import Export
from starmart.sources.json_lines import explode_field_kinds


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the row, null and distinct counts of every column in the five exported tables."""
    export = Export(spark, data_dir)
    sources = {
        "raw_business": export.businesses,
        "raw_user": export.users,
        "raw_review": export.reviews,
        "raw_checkin": export.checkins,
        "raw_tip": export.tips,
    }
    return union_with_labels(
        {name: profiling.profile_table(df) for name, df in sources.items()},
        "table_name",
    )


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in the delivered JSON, with line counts per source."""
    fields = explode_field_kinds(
        Export(spark, data_dir).json_lines.select("source", "line")
    )
    return fields.groupBy("source", "field", "kind").agg(count("*").alias("line_count"))


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 reviews by ID."""
    return first_n_by_key(Export(spark, data_dir).reviews, "review_id", 20)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate or null keys that would result from appending updates to the export as is."""
    export = Export(spark, data_dir)
    sources = {
        "business": ("business_id", [export.businesses, export.business_updates]),
        "user": ("user_id", [export.users, export.user_updates]),
        "review": ("review_id", [export.reviews, export.review_updates]),
        "checkin": ("business_id", [export.checkins]),
    }
    violations = {
        name: constraints.find_key_violations(
            union_all(df.select(key) for df in dfs), key
        )
        for name, (key, dfs) in sources.items()
    }
    return union_with_labels(violations, "table_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referenced business and user IDs that do not exist, with the number of orphaned rows for each."""
    export = Export(spark, data_dir)
    businesses = export.businesses
    users = export.users
    reviews = export.reviews
    tips = export.tips
    violations = {
        "review_business": constraints.find_missing_parents(
            reviews, "business_id", businesses
        ),
        "checkin_business": constraints.find_missing_parents(
            export.checkins, "business_id", businesses
        ),
        "tip_business": constraints.find_missing_parents(
            tips, "business_id", businesses
        ),
        "review_user": constraints.find_missing_parents(reviews, "user_id", users),
        "tip_user": constraints.find_missing_parents(tips, "user_id", users),
        "friend_user": constraints.find_missing_parents(
            explode_friend_edges(users), "friend_id", users, "user_id"
        ),
    }
    return union_with_labels(violations, "relation")


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse values that violate the target columns' length or integer range limits."""
    export = Export(spark, data_dir)
    tables = {
        DIM_LOCATION: export.businesses,
        DIM_BUSINESS: export.businesses,
        DIM_USER: build_user_profiles(export.users),
    }
    violations = {
        table.name: constraints.count_bound_violations(df, table)
        for table, df in tables.items()
    }
    return union_with_labels(violations, "table_name")


def friend_edge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate entries in each user's friend list."""
    return consistency.find_duplicate_edges(
        explode_friend_edges(Export(spark, data_dir).users)
    )


def friend_edge_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each friendship as mutual, one-way or a self-loop."""
    return consistency.classify_edge_reciprocity(
        explode_friend_edges(Export(spark, data_dir).users)
    )


def reconcile_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each business's site-reported review count and stars with its loaded and dropped reviews."""
    export = Export(spark, data_dir)
    return consistency.reconcile_ratings(
        export.businesses, export.reviews, export.users
    )


def place_name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's spelling variants to a canonical name."""
    return consistency.standardize_city_names(Export(spark, data_dir).businesses)


def duplicate_business_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of business records that are likely duplicates."""
    return consistency.find_duplicate_listings(Export(spark, data_dir).businesses)


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and tips by load outcome: loaded, or dropped for an unknown business, user or both."""
    export = Export(spark, data_dir)
    sources = {"review": staged_reviews(export.reviews), "tip": stage_tips(export.tips)}
    businesses = export.businesses
    users = export.users
    outcomes = {
        name: consistency.count_load_outcomes(df, businesses, users)
        for name, df in sources.items()
    }
    return union_with_labels(outcomes, "source")


def case_mismatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for orphaned IDs in reviews and tips that differ from a known ID only by case."""
    export = Export(spark, data_dir)
    activity = union_all(
        df.select("business_id", "user_id") for df in (export.reviews, export.tips)
    )
    parents = {"business": export.businesses, "user": export.users}
    fixes = {
        name: plausibility.suggest_id_case_fixes(activity, f"{name}_id", df)
        for name, df in parents.items()
    }
    return union_with_labels(fixes, "parent")


def reviews_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviews dated before their author signed up."""
    export = Export(spark, data_dir)
    return plausibility.find_reviews_before_signup(
        staged_reviews(export.reviews), export.users
    )


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report businesses that are location outliers for their city, flagging swapped latitude and longitude."""
    return plausibility.find_location_outliers(Export(spark, data_dir).businesses)


def visits_outside_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each business's visits that fall outside its listed opening hours."""
    export = Export(spark, data_dir)
    return plausibility.count_visits_outside_hours(export.businesses, export.checkins)
