"""Near-duplicate grouping using an exact metric-space similarity join on Jaccard distance.

Every matching pair of documents shares a region; ``jaccard_seeds`` builds the initial regions. Regions too large for
one task are partitioned recursively (Jacox and Samet, 2008; Silva and Reed, 2012):

1. Pivots are sampled from the region, and each document is assigned to the Voronoi cell of its nearest pivot.
2. By the triangle inequality, a document can have a match in another cell only if that cell's pivot is at most two
   radii farther away than its own. Documents in this window are replicated to that cell.
3. A document within one radius of a pivot matches it and inherits its ``label``. Documents with the same label are
   already connected and need no comparison, so a million duplicates of one page are resolved in a single iteration.

If splitting into cells would not reduce the work, the region is split into tiles instead, skipping tiles that would only
compare its largest label with itself. Regions, cells and tiles that fit in a task are joined locally, and the connected
components of all edges form the groups. Candidates are never capped or sampled.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from adshelf.functions.aggregates import sum_if
from adshelf.functions.draws import Draws
from adshelf.llm.columns import text_or_empty
from adshelf.llm.components import find_component_roots
from adshelf.llm.jaccard_seeds import count_shingles, build_seed_regions
from adshelf.llm.jaccard_tasks import ASSIGNMENT_SCHEMA, EDGE_SCHEMA, RegionTasks
from adshelf.llm.shingles import JaccardMetric
from adshelf.operators.frames import union_all
from adshelf.operators.joins import join_lookup
from adshelf.operators.ordering import top_n_per_group
from adshelf.session import get_shuffle_partitions
from adshelf.sources.files import materialize

# Maximum load per task. A document's weight is its shingle count divided by SHINGLES_PER_WEIGHT, rounded up.
CAPACITY = 512
LEAST_WORTHWHILE_LOAD = 128
SHINGLES_PER_WEIGHT = 4096
PIVOTS = 32
# Split a region into cells only if they need at most this fraction of its comparisons.
WORTHWHILE_SHARE = 0.75
WHOLE_REGION = -1


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count: near-duplicates compress so well that AQE would coalesce to a few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _num_splits(load: Column, capacity: int) -> Column:
    return F.ceil(load / capacity).cast("int")


def _build_initial_regions(
    texts_df: DataFrame, seeds_df: DataFrame, capacity: int
) -> DataFrame:
    """Return ``region, load, doc_id, weight, text, label`` for seed regions with at least two documents."""
    weight = F.least(
        F.ceil(F.col("size") / SHINGLES_PER_WEIGHT), F.lit(capacity // 4)
    ).alias("weight")
    members_df = seeds_df.select("region", "doc_id", weight)
    sizes_df = members_df.groupBy("region").agg(
        F.sum("weight").alias("load"), F.count("*").alias("documents")
    )
    loads_df = materialize(
        sizes_df.where(F.col("documents") > 1).drop("documents"), "loads"
    )
    candidates_df = join_lookup(members_df, loads_df, ["region"], weight="load")
    joined_df = texts_df.where(F.col("text").rlike(r"\S")).join(
        candidates_df.hint("shuffle_hash"), "doc_id"
    )
    return joined_df.dropDuplicates(["doc_id", "region"]).withColumn(
        "label", F.col("doc_id")
    )


def _assign_to_pivots(
    oversized_df: DataFrame, tasks: RegionTasks, capacity: int, depth: int
) -> DataFrame:
    """Assign documents in oversized regions to pivots, salting each region and replicating its pivots to every part."""
    num_parts = _num_splits(F.col("load"), capacity)
    # Pre-sample about twice the required pivots, so a region of any size sends only a few texts to a single task.
    sample_key = (
        Draws.keyed(depth, "doc_id").uniform() * F.col("load") / F.col("weight")
    )
    pivots_df = top_n_per_group(
        oversized_df.where(sample_key < 2 * PIVOTS),
        ["region"],
        [sample_key, "doc_id"],
        PIVOTS,
    ).drop("rank")
    replicas_df = pivots_df.withColumns(
        {
            "is_pivot": F.lit(True),
            "part": F.explode(F.sequence(F.lit(0), num_parts - 1)),
        }
    )
    salted_df = oversized_df.withColumns(
        {"is_pivot": F.lit(False), "part": F.pmod(F.hash("doc_id"), num_parts)}
    )
    grouped = _repartition_and_group(
        salted_df.unionByName(replicas_df), "region", "part"
    )
    return grouped.applyInArrow(lambda table: tasks.assign(table), ASSIGNMENT_SCHEMA)


def _plan_region_splits(assigned_df: DataFrame) -> DataFrame:
    """Compute each region's ``load``, ``core_load``, unconnected cell loads and whether to split it (``divides``)."""
    cells_df = (
        assigned_df.withColumn("cell", F.explode(F.array_append("cells", WHOLE_REGION)))
        .groupBy("region", "cell")
        .agg(
            F.sum("weight").alias("load"),
            sum_if(F.col("is_core"), "weight").alias("core_load"),
            (F.min("label") < F.max("label")).alias("is_open"),
        )
    )
    is_unconnected = (F.col("cell") != WHOLE_REGION) & F.col("is_open")
    comparisons = F.sum(F.when(is_unconnected, F.pow("load", 2)).otherwise(0))
    return cells_df.groupBy("region").agg(
        F.max("load").alias("load"),
        F.max("core_load").alias("core_load"),
        F.map_from_entries(
            F.collect_list(F.when(is_unconnected, F.struct("cell", "load")))
        ).alias("cell_loads"),
        (comparisons <= WORTHWHILE_SHARE * F.pow(F.max("load"), 2)).alias("divides"),
    )


def _cells(planned_df: DataFrame) -> DataFrame:
    """Turn each unconnected cell of a split region into a new region."""
    return (
        planned_df.where("divides")
        .withColumn("cell", F.explode("cells"))
        .withColumns(
            {
                "region": F.xxhash64("region", "cell"),
                "load": F.try_element_at("cell_loads", "cell"),
            }
        )
        .where(F.col("load").isNotNull())
        .select("region", "load", "doc_id", "weight", "text", "label")
    )


def _tiles(planned_df: DataFrame, capacity: int) -> DataFrame:
    """Tile unsplit regions into pairs of half-capacity blocks, skipping pairs where both blocks are in the core."""
    is_core = F.col("is_core")
    block = F.col("block")
    partner = F.col("partner")
    num_non_core_blocks = _num_splits(F.col("load") - F.col("core_load"), capacity // 2)
    num_core_blocks = _num_splits(F.col("core_load"), capacity // 2)
    core_block, non_core_block = (
        F.pmod(F.hash("doc_id"), n) for n in (num_core_blocks, num_non_core_blocks)
    )
    num_partners = F.when(is_core, num_non_core_blocks).otherwise(
        num_non_core_blocks + num_core_blocks
    )
    return (
        planned_df.where(~F.col("divides"))
        .withColumn(
            "block",
            F.when(is_core, num_non_core_blocks + core_block).otherwise(non_core_block),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .where(partner != block)
        .withColumn(
            "region",
            F.xxhash64("region", F.least(block, partner), F.greatest(block, partner)),
        )
    )


def _find_similar_pairs(
    texts_df: DataFrame, counts: DataFrame, tasks: RegionTasks, capacity: int
) -> DataFrame:
    """Split regions until each fits in a task, then self-join them into ``node, other`` pairs, which may repeat."""
    if capacity < 4:
        raise ValueError(f"a task must take at least four documents, not {capacity}")
    seeds_df = materialize(build_seed_regions(texts_df, counts, tasks.metric), "seeds")
    # Regions larger than the average load per partition would cause skew and leave other tasks idle.
    capacity = min(
        capacity,
        max(
            seeds_df.count() // get_shuffle_partitions(texts_df.sparkSession),
            LEAST_WORTHWHILE_LOAD,
        ),
    )
    regions_df = _build_initial_regions(texts_df, seeds_df, capacity)
    edge_dfs = []
    leaf_dfs = []
    for depth in count():
        regions_df = materialize(regions_df, "regions")
        leaf_dfs.append(regions_df.where(F.col("load") <= capacity))
        oversized_df = regions_df.where(F.col("load") > capacity)
        if oversized_df.isEmpty():
            break
        assigned_df = materialize(
            _assign_to_pivots(oversized_df, tasks, capacity, depth), "assigned"
        )
        edge_dfs.append(
            assigned_df.select(
                F.col("doc_id").alias("node"), F.col("label").alias("other")
            )
        )
        planned_df = join_lookup(
            assigned_df,
            materialize(_plan_region_splits(assigned_df), "plans"),
            ["region"],
            weight="load",
        )
        leaf_dfs.append(_tiles(planned_df, capacity))
        regions_df = _cells(planned_df)
    leaf_groups = _repartition_and_group(
        union_all(df.select("region", "label", "text") for df in leaf_dfs), "region"
    )
    edge_dfs.append(
        leaf_groups.applyInArrow(lambda table: tasks.join(table), EDGE_SCHEMA)
    )
    return union_all(edge_dfs).where(F.col("node") != F.col("other"))


def find_near_duplicate_groups(
    documents: DataFrame,
    metric: JaccardMetric = JaccardMetric(),
    capacity: int = CAPACITY,
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set size (``n_shingles``) and smallest connected id (``component_id``).

    A text with fewer words than the shingle size forms a single shingle. Blank or null text has no shingles and matches
    nothing. Rows with the same id are treated as duplicates of one document. Rows with a null id match nothing and have
    no component. ``capacity`` bounds the work per task and does not affect the result.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    counts = materialize(count_shingles(texts_df, metric), "counts")
    edges_df = _find_similar_pairs(
        texts_df, counts, RegionTasks(metric, every_link=False), capacity
    )
    roots_df = find_component_roots(edges_df).withColumnRenamed("node", "doc_id")
    return (
        counts.where(F.col("key").isNull())
        .join(roots_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("amount").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )
    )


def similarity_join(
    documents: DataFrame,
    metric: JaccardMetric = JaccardMetric(),
    capacity: int = CAPACITY,
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct texts, for callers that need more than group membership.

    The first DataFrame maps each ``doc_id`` to its ``representative``, the smallest id with identical text. The second
    lists each matching pair of representatives once, as ``doc_id, other_id, similarity``, with the smaller id first. It
    grows quadratically with the size of a near-duplicate group. Edge cases are handled as in
    ``find_near_duplicate_groups``, except that rows with a null id are dropped.
    """
    valid_df = documents.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )
    digests_df = materialize(
        valid_df.select("doc_id", F.sha2(text_or_empty(), 256).alias("digest")),
        "digests",
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    canonical_df = materialize(groups_df, "classes")
    members_df = join_lookup(
        digests_df, canonical_df, ["digest"], weight="copies"
    ).select("doc_id", "representative")

    texts_df = materialize(
        valid_df.join(
            canonical_df, F.col("doc_id") == F.col("representative"), "left_semi"
        ),
        "texts",
    )
    counts = materialize(count_shingles(texts_df, metric), "counts")
    edges_df = _find_similar_pairs(
        texts_df, counts, RegionTasks(metric, every_link=True), capacity
    )
    return (
        members_df,
        edges_df.select("other", "node", "similarity")
        .toDF("doc_id", "other_id", "similarity")
        .distinct(),
    )
