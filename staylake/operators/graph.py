"""Connected components by alternating star contractions on DataFrames.

Each round links the larger neighbours of every node to its smallest
neighbour, then its smaller ones likewise. A chain halves from round to
round, so the rounds grow with the logarithm of a component's diameter.
Minima are aggregated before the shuffle, so a node with very many edges
costs one row per task, and each round is checkpointed to the shared folder,
which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.sources.tables import ensure_checkpoint_dir


def star_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for each node with an edge that is not the smallest of its component."""
    ensure_checkpoint_dir(edges.sparkSession)
    high, low = F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    links = edges.filter("src <> dst").select(high, low).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("near")).select("node", F.least("node", "near").alias("least"))
        large = links.join(least, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
        own = links.join(least, F.col("high") == F.col("node")).select("high", F.col("least").alias("low"))
        large = large.unionByName(own).distinct()
        smallest = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(smallest, F.col("high") == F.col("node")).filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = small.unionByName(smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct().checkpoint()


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label of each node = smallest ``label`` reachable through ``edges``.

    ``nodes``: (node, label); ``edges``: (src, dst), read as undirected.
    Returns (node, label).
    """
    roots = star_roots(edges).withColumnRenamed("node", "_of")
    rooted = nodes.join(roots, F.col("node") == F.col("_of"), "left").select("node", "label", F.coalesce("root", "node").alias("_root"))
    least = rooted.groupBy("_root").agg(F.min("label").alias("_least"))
    return rooted.join(least, "_root").select("node", F.col("_least").alias("label"))


def components_with_min_member(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = smallest node id of its component."""
    return min_label_components(nodes.select("node", F.col("node").alias("label")), edges).withColumnRenamed("label", "component")


def reviewer_listing_communities(reviews: DataFrame) -> DataFrame:
    """Listings linked through shared reviewers: per listing its community
    (smallest listing_id in the component) with listing and reviewer counts.

    A reviewer links the smallest of their listings with each of the others,
    which joins the same listings as all pairs would. So the graph holds
    listings only, and its size does not follow the number of reviewers.
    """
    own = Window.partitionBy("reviewer_id").orderBy("listing_id")
    pairs = reviews.filter("listing_id IS NOT NULL AND reviewer_id IS NOT NULL").select("listing_id", "reviewer_id")
    led = pairs.withColumns({"first_listing": F.first("listing_id").over(own), "nth": F.row_number().over(own)})
    ensure_checkpoint_dir(reviews.sparkSession)
    links = led.groupBy("first_listing", "listing_id").agg(F.count_if(F.col("nth") == 1).alias("reviewers")).checkpoint()
    listings = reviews.filter("listing_id IS NOT NULL").select(F.col("listing_id").alias("node")).distinct()
    groups = components_with_min_member(listings, links.select(F.col("first_listing").alias("src"), F.col("listing_id").alias("dst")))
    led_by = links.filter("first_listing = listing_id").select(F.col("listing_id").alias("node"), "reviewers")
    members = groups.join(led_by, "node", "left").select(F.col("node").alias("listing_id"), F.col("component").alias("community"), "reviewers")
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("listings"), F.coalesce(F.sum("reviewers"), F.lit(0)).alias("reviewers"))
    return members.drop("reviewers").join(sizes, "community").select("listing_id", "community", "listings", "reviewers")


def duplicate_groups(nodes: DataFrame, edges: DataFrame, min_size: int = 2) -> DataFrame:
    """Components of size >= min_size: (listing_id, group_id, size)."""
    comp = components_with_min_member(nodes.select(F.col("listing_id").alias("node")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return comp.join(sizes, "component").filter(F.col("size") >= min_size).select(
        F.col("node").alias("listing_id"), F.col("component").alias("group_id"), "size"
    )
