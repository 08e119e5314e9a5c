"""Remove boilerplate, defined as lines that occur on many different sites.

A line repeated a million times on one site may be real content, whereas a line shared by many sites is typically a
cookie notice or a footer. Distinct sites per line are estimated with a HyperLogLog sketch that is merged before and
after the shuffle, so even the most frequent line shuffles only one small row per task. Exact counts are computed only
for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.llm.columns import row_key, text_or_empty
from adshelf.operators.joins import join_lookup, semi_join
from adshelf.sources.files import materialize

MIN_SITES = 10
SKETCH_BITS = 10
# Estimates more than this many standard errors from the threshold skip the exact count.
SKETCH_MARGIN_STD_ERRORS = 6


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _explode_line_hashes(documents: DataFrame, site: Column) -> DataFrame:
    """Return ``row_key, site, line_no, line_hash`` for every non-blank line."""
    content = F.btrim("line", F.lit(" \t\r\f\v"))
    return (
        documents.select(
            row_key(), F.when(site.isNotNull(), F.xxhash64(site)).alias("site"), "text"
        )
        .select(
            "row_key", "site", F.posexplode(_split_lines()).alias("line_no", "line")
        )
        .where(content != "")
        .select("row_key", "site", "line_no", F.xxhash64(content).alias("line_hash"))
    )


def _find_boilerplate(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the occurrences of lines that appear on at least ``min_sites`` distinct sites."""
    margin = math.ceil(
        min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    line_stats = occurrences.groupBy("line_hash").agg(
        F.count("*").alias("uses"), estimate.alias("sites")
    )
    # Keep frequent lines in the lookup even if they are on few sites, so the join can detect their skew and salt them.
    frequent_lines = materialize(line_stats.where(F.col("uses") >= min_sites), "spread")
    with_estimates = join_lookup(
        occurrences, frequent_lines, ["line_hash"], weight="uses"
    )
    candidates = materialize(
        with_estimates.where(F.col("sites") >= min_sites - margin), "suspects"
    )

    is_above_margin = F.col("sites") > min_sites + margin
    borderline = candidates.where(~is_above_margin)
    exact_counts = borderline.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.where(F.col("sites") >= min_sites).select("line_hash")
    return candidates.where(is_above_margin).unionByName(
        semi_join(borderline, materialize(confirmed, "confirmed"))
    )


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines shared by at least ``min_sites`` sites, returning ``doc_id, text, n_lines, removed_lines`` per row.

    Lines are split on ``\\n`` and compared after trimming whitespace. ``removed_lines`` holds the zero-based indices of
    the removed lines; all others, including blank lines, are unchanged. Rows with a null ``site`` and duplicate rows
    have boilerplate removed but do not increase any line's site count. A null or empty text counts as one blank line.
    """
    if min_sites < 2:
        raise ValueError(
            f"boilerplate is shared by at least two sites, not {min_sites}"
        )
    occurrences = materialize(
        _explode_line_hashes(documents, F.col(site) if isinstance(site, str) else site),
        "lines",
    )
    removals = (
        _find_boilerplate(occurrences, min_sites, sketch_bits)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )
    removed_indices = F.coalesce("removed", F.array())
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    return (
        documents.select("doc_id", "text", row_key())
        .join(removals, "row_key", "left")
        .withColumn("lines", _split_lines())
        .select(
            "doc_id",
            F.array_join(
                F.transform(retained_indices, lambda line_no: F.get("lines", line_no)),
                "\n",
            ).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            removed_indices.alias("removed_lines"),
        )
    )
