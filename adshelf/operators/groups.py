"""Find groups of advertisers that are connected through shared product ids."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshelf.operators.joins import join_lookup
from adshelf.sources.files import materialize


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops and duplicates."""
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    return (
        links.where(F.col("node") != F.col("other"))
        .select(F.inline(both_directions))
        .distinct()
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root in ``mapping``, leaving unmapped nodes unchanged."""
    joined = join_lookup(
        df,
        mapping.withColumnsRenamed({"root": "_root", "node": column}),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other`` node with a ``root`` identifying its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node into the member of
    its neighbourhood with the smallest hash. Reseeding the hash each time removes a constant fraction of the nodes for
    any graph shape, so the iteration count is logarithmic even for a long chain, and the edge count never grows.
    """
    links = materialize(_symmetrise_edges(links), "links")
    mappings = []
    for iteration in count():
        if links.isEmpty():
            break
        neighbourhoods = links.select(
            "node", F.explode(F.array("node", "other")).alias("member")
        )
        min_hash_member = F.min(
            F.struct(F.xxhash64(F.lit(iteration), "member"), "member")
        )["member"]
        mapping = materialize(
            neighbourhoods.groupBy("node").agg(min_hash_member.alias("root")), "merges"
        )
        links = materialize(
            _symmetrise_edges(
                _remap_nodes(_remap_nodes(links, "node", mapping), "other", mapping)
            ),
            "links",
        )
        mappings.append(mapping)

    roots = mappings.pop() if mappings else links.withColumnRenamed("other", "root")
    for mapping in reversed(mappings):
        roots = materialize(_remap_nodes(mapping, "root", roots), "roots")
    return roots.select("node", "root")


def find_advertiser_groups(catalog: DataFrame) -> DataFrame:
    """Return each advertiser's ``group_id`` (the smallest id in its group) and ``group_size``.

    Each product's sellers are linked to one representative seller rather than pairwise, so the edge count grows linearly.
    """
    offers = catalog.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("advertiser_id").alias("node")
    )
    product_stats = offers.groupBy("product_id").agg(
        F.min("node").alias("other"),
        F.max("node").alias("last_seller"),
        F.count("*").alias("offers"),
    )
    shared_products = materialize(
        product_stats.where(F.col("other") != F.col("last_seller")).drop("last_seller"),
        "shared",
    )
    roots = connected_components(
        join_lookup(offers.distinct(), shared_products, ["product_id"], weight="offers")
    )

    groups = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = roots.withColumnRenamed("node", "advertiser_id")
    linked_advertisers = join_lookup(
        members, materialize(groups, "groups"), ["root"], weight="group_size"
    )
    all_advertisers = (
        catalog.select("advertiser_id")
        .distinct()
        .join(linked_advertisers, "advertiser_id", "left")
    )
    return all_advertisers.select(
        "advertiser_id",
        F.coalesce("group_id", "advertiser_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
