"""Identity resolution: find ids that belong to the same person but are counted separately in the gold summary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.operators.graphs import label_components, build_edges_by_shared_values
from lakesmelt.workspace import materialise


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group ids connected by shared email addresses, labelling each with its group's smallest id and size."""
    emails = (
        customers.filter(F.col("email").contains("@")).select("id", "email").distinct()
    )
    edges = build_edges_by_shared_values(emails, "id", ["email"])
    components = label_components(customers.select("id").distinct(), "id", "id", edges)
    return components.select(
        "id", F.col("first_member").alias("group_id"), "group_size"
    )


def find_likely_duplicates(customers: DataFrame) -> DataFrame:
    """Find likely duplicate signups by fuzzy matching and group them under their smallest id.

    Two signups match if both their emails and their names are equal after deleting at most one character from
    each, ignoring case and surrounding whitespace. This covers one deletion, insertion, substitution or
    transposition. Matches share a blocking key, so no pairwise comparison is needed. Returns ``id``, ``group_id``,
    ``group_size``, and a representative ``name`` and ``email`` per id for manual review.
    """
    signups = customers.select(
        "id",
        _normalise_text("name").alias("name"),
        _normalise_text("email").alias("email"),
    )
    signups = signups.filter((F.col("name") != "") & (F.col("email") != "")).distinct()
    match_keys = (
        signups.withColumn("address", F.xxhash64("email"))
        .join(_email_blocking_keys(signups), "address")
        .select(
            "id",
            "email_key",
            F.explode(_fuzzy_match_keys(F.col("name"))).alias("name_key"),
        )
    )
    edges = materialise(
        build_edges_by_shared_values(
            match_keys, "id", ["email_key", "name_key"]
        ).distinct(),
        "matches",
    )

    matched_ids = edges.select(F.explode(F.array("source", "target")).alias("id"))
    contact_details = customers.groupBy("id").agg(
        F.min(F.struct("name", "email")).alias("shown")
    )
    components = label_components(
        contact_details.join(matched_ids, "id", "left_semi"), "id", "id", edges
    )
    return components.select(
        "id", F.col("first_member").alias("group_id"), "group_size", "shown.*"
    )


def _normalise_text(column: str) -> Column:
    return F.lower(F.btrim(F.col(column), F.lit(" \t\r\n")))


def _fuzzy_match_keys(text: Column) -> Column:
    """Return the distinct hashes of ``text`` and all of its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
        )
    )


def _email_blocking_keys(signups: DataFrame) -> DataFrame:
    """Return the blocking keys per ``address`` hash that could match another id. Most addresses have none."""
    emails = signups.groupBy("email").agg(
        (F.min("id") < F.max("id")).alias("has_several_ids")
    )
    keys = emails.select(
        F.xxhash64("email").alias("address"),
        "has_several_ids",
        F.explode(_fuzzy_match_keys(F.col("email"))).alias("email_key"),
    )
    # Each window partition holds only the distinct addresses within one deletion of its key.
    has_fuzzy_match = F.count("*").over(Window.partitionBy("email_key")) > 1
    has_exact_match = F.col("has_several_ids") & (
        F.col("email_key") == F.col("address")
    )
    return (
        keys.withColumn("useful", has_fuzzy_match | has_exact_match)
        .filter("useful")
        .select("address", "email_key")
    )
