"""Jobs that link buyers and tenders by registration number, shared files and name similarity."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tenderlake.functions.dates import to_utc_date
from tenderlake.functions.fields import first_number
from tenderlake.functions.text import distinct_words, name_key
from tenderlake.operators.attachments import downloaded_links
from tenderlake.operators.components import connected_components, with_component_stats
from tenderlake.operators.similarity import find_best_matches
from tenderlake.operators.skew import salted_join
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import DOWNLOADS, LINKS, RAW_TENDERS, TENDERS
from tenderlake.vocabulary import BIDDING_ID, COMPLETED_ID, DEFAULT_AS_OF


def customer_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve buyer name variants to one identity when they share a registration number."""
    lake = Lake(spark, input_dir)
    stored = lake.read_parallel(TENDERS).select(
        "reg_number", name_key("customer_name").alias("node")
    )
    scraped = lake.read_parallel(RAW_TENDERS).select(
        first_number("reg_number"), name_key("customer")
    )
    variants = materialize(stored.union(scraped).distinct())
    variants = variants.filter(col("reg_number").isNotNull() & (col("node") != ""))

    # Link each variant to the minimum one for its reg_number, which avoids all-pairs edges.
    hubs = variants.groupBy("reg_number").agg(F.min("node").alias("hub"))
    edges = salted_join(variants, hubs, ["reg_number"], spread_by=["node"]).select(
        "node", "hub"
    )
    tender_counts = hubs.groupBy(col("hub").alias("node")).agg(
        count("*").alias("numbers")
    )
    components = materialize(
        connected_components(edges.distinct()).join(tender_counts, "node", "left")
    )
    return with_component_stats(
        components, F.sum("numbers").alias("tender_count")
    ).select(
        col("node").alias("customer_key"),
        col("least").alias("identity_key"),
        col("size").alias("spelling_count"),
        "tender_count",
    )


def shared_document_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    min_bytes: int = 100,
    standard_form_above: int = 20,
) -> DataFrame:
    """Group tenders connected by identical attachments, which indicate reused documentation.

    To avoid spurious links, ignore tiny files and standard forms attached to many tenders.
    """
    lake = Lake(spark, input_dir)
    files = downloaded_links(lake.read(LINKS), lake.read(DOWNLOADS))
    files = files.filter(col("size_bytes") >= min_bytes)
    tender_hashes = materialize(
        files.select("sha256", col("reg_number").alias("node")).distinct()
    )
    shared_hashes = (
        tender_hashes.groupBy("sha256")
        .agg(F.min("node").alias("hub"), count("*").alias("holders"))
        .filter(col("holders").between(2, standard_form_above))
    )
    edges = salted_join(tender_hashes, shared_hashes, ["sha256"], spread_by=["node"])
    shared_file_counts = edges.groupBy("node").agg(count("*").alias("shared_files"))
    groups = with_component_stats(
        connected_components(edges.select("node", "hub").distinct())
    )
    return groups.join(shared_file_counts, "node").select(
        col("node").alias("reg_number"),
        col("least").alias("group_number"),
        col("size").alias("group_size"),
        "shared_files",
    )


def similar_completed_tenders(
    spark: SparkSession,
    input_dir: str,
    *,
    min_similarity: float = 0.6,
    subset_cost: float = 32.0,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """For each tender open for bidding, find the completed tender with the most similar name.

    The match must have a different registration number. Its price is a benchmark for bidders.
    `subset_cost` only affects performance: it is the cost of shuffling one row, in comparisons.
    """
    tenders = Lake(spark, input_dir).read(TENDERS)
    columns = [
        col("tender_id").alias("id"),
        col("reg_number").alias("owner"),
        distinct_words("tender_name").alias("words"),
    ]
    bidding = tenders.filter(
        (col("stage_id") == BIDDING_ID) & (col("end_date") >= to_utc_date(as_of))
    )
    completed = tenders.filter(col("stage_id") == COMPLETED_ID)
    threshold = Fraction(min_similarity).limit_denominator(1_000)
    matches = materialize(
        find_best_matches(
            bidding.select(columns), completed.select(columns), threshold, subset_cost
        )
    )
    prices = completed.select(col("tender_id").alias("match_id"), "price")
    return salted_join(matches, prices, ["match_id"], spread_by=["id"]).select(
        col("id").alias("tender_id"),
        col("match_id").alias("match_tender_id"),
        col("similarity").alias("name_similarity"),
        col("price").alias("match_price"),
    )
