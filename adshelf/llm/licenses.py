"""Detect licence notices, even if reworded or rewrapped, with an exact set-containment join of blocks and templates.

Words are runs of letters, digits and non-ASCII characters, with ``A-Z`` lowercased. Tokens are word bigrams. Text
blocks are twice as long as the longest template and overlap by half, so every notice fits entirely within one block.
A block matches a template if it contains at least a given fraction of the template's distinct tokens.

Tokens are ranked by corpus frequency, rarest first, and both sides are sorted by rank. Three filters then prune
candidate pairs without losing a match (Xiao, Wang, Lin and Yu, 2008):

prefix       sets with enough overlap share a token in their prefixes, so only prefix tokens are joined
length       a block needs at least as many template tokens as the required overlap
positional   enough tokens must follow the shared token on both sides
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.llm.columns import ascii_lower, create_literal_df, row_key, text_or_empty
from adshelf.llm.license_notices import LICENSE_NAMES, NOTICES, LicenseNotice
from adshelf.sources.files import materialize

WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
CONTAINMENT_PERCENT = 80


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _extract_bigrams(text: str) -> set[str]:
    words = _split_words(text)
    return {f"{first} {second}" for first, second in zip(words, words[1:])}


def _find_occurrences(
    documents: DataFrame, names: Mapping[str, str], vocabulary: set[str]
) -> DataFrame:
    """Compute ``n_words`` and the positions of licence ``names`` and template ``tokens`` in a single text scan."""
    words, starts = F.col("words"), F.col("starts")
    phrases = {" ".join(_split_words(name)): label for name, label in names.items()}
    first_words = sorted({phrase.split(" ")[0] for phrase in (*phrases, *vocabulary)})

    def phrase_at(start: Column, length: int) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(length))
        )

    def find_phrase(phrase: str) -> Column:
        first, *rest = phrase.split(" ")
        positions = F.filter(
            starts,
            lambda i: (F.get(words, i) == first)
            & (phrase_at(i, 1 + len(rest)) == phrase),
        )
        return F.transform(
            positions,
            lambda i: F.struct(i.alias("start"), F.lit(phrases[phrase]).alias("label")),
        )

    empty_names = F.array().cast("array<struct<start:int,label:string>>")
    token_starts = F.filter(starts, lambda i: phrase_at(i, 2).isin(sorted(vocabulary)))
    return (
        documents.select(
            row_key(),
            F.regexp_extract_all(
                ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0
            ).alias("words"),
        )
        .withColumn(
            "starts",
            F.array_compact(
                F.transform(words, lambda word, i: F.when(word.isin(first_words), i))
            ),
        )
        .select(
            "row_key",
            F.size(words).cast("long").alias("n_words"),
            F.concat(empty_names, *map(find_phrase, phrases)).alias("names"),
            F.transform(
                token_starts,
                lambda i: F.struct(i.alias("start"), phrase_at(i, 2).alias("token")),
            ).alias("tokens"),
        )
    )


def _rank_tokens_by_frequency(
    occurrences: DataFrame, vocabulary: set[str]
) -> dict[str, int]:
    """Rank template tokens by ascending corpus frequency. Other tokens cannot contribute to any overlap."""
    frequencies = dict(
        occurrences.select(F.inline("tokens")).groupBy("token").count().collect()
    )
    rarest_first = sorted(
        vocabulary, key=lambda token: (frequencies.get(token, 0), token)
    )
    return {token: rank for rank, token in enumerate(rarest_first)}


def _min_overlap(notice: LicenseNotice, percent: int) -> int:
    return -(-len(_extract_bigrams(notice.text)) * percent // 100)


def _build_templates(
    spark: SparkSession,
    notices: Sequence[LicenseNotice],
    ranks: Mapping[str, int],
    percent: int,
) -> DataFrame:
    rows = (
        (
            notice.label,
            notice.family,
            _min_overlap(notice, percent),
            sorted(map(ranks.get, _extract_bigrams(notice.text))),
        )
        for notice in notices
    )
    return create_literal_df(
        spark, "label string, family string, needed int, template array<int>", rows
    )


def _build_blocks(
    occurrences: DataFrame, ranks: Mapping[str, int], stride: int
) -> DataFrame:
    """Collect the sorted template token ranks into ``block`` for each row and ``block_no``."""
    rank_lookup = create_literal_df(
        occurrences.sparkSession, "token string, rank int", ranks.items()
    )
    stride_index = F.floor(F.col("start") / stride)
    return (
        occurrences.select("row_key", F.inline("tokens"))
        .join(F.broadcast(rank_lookup), "token")
        .withColumn(
            "block_no",
            F.explode(F.array(F.greatest(stride_index - 1, F.lit(0)), stride_index)),
        )
        .groupBy("row_key", "block_no")
        .agg(F.sort_array(F.collect_set("rank")).alias("block"))
    )


def _explode_prefix_tokens(
    df: DataFrame, tokens_col: str, min_overlap: Column
) -> DataFrame:
    """Return one row per prefix token in ``tokens_col``, with the token count from there to the end of the array."""
    prefix = F.posexplode(
        F.slice(tokens_col, 1, F.size(tokens_col) - min_overlap + 1)
    ).alias("place", "rank")
    return (
        df.select("*", prefix)
        .withColumn(f"{tokens_col}_rest", F.size(tokens_col) - F.col("place"))
        .drop("place")
    )


def _match_templates(
    occurrences: DataFrame, notices: Sequence[LicenseNotice], percent: int
) -> DataFrame:
    """Return ``row_key, start_word, end_word, label, family, containment`` for every matching block-template pair."""
    ranks = _rank_tokens_by_frequency(occurrences, _build_vocabulary(notices))
    stride = max(len(_split_words(notice.text)) for notice in notices)
    min_required = F.lit(min(_min_overlap(notice, percent) for notice in notices))
    required_overlap = F.col("needed")
    blocks = _build_blocks(
        occurrences.where(F.size("tokens") >= min_required), ranks, stride
    )
    templates = _explode_prefix_tokens(
        _build_templates(occurrences.sparkSession, notices, ranks, percent),
        "template",
        required_overlap,
    )
    overlap = F.size(F.array_intersect("block", "template"))
    return (
        _explode_prefix_tokens(
            blocks.where(F.size("block") >= min_required), "block", min_required
        )
        .join(F.broadcast(templates), "rank")
        .where(F.size("block") >= required_overlap)
        .where(F.least("block_rest", "template_rest") >= required_overlap)
        .where(overlap >= required_overlap)
        .select(
            "row_key",
            (F.col("block_no") * stride).alias("start_word"),
            ((F.col("block_no") + 2) * stride).alias("end_word"),
            "label",
            "family",
            (overlap / F.size("template")).alias("containment"),
        )
    )


def _build_vocabulary(notices: Sequence[LicenseNotice]) -> set[str]:
    tokens = [_extract_bigrams(notice.text) for notice in notices]
    if not tokens or not all(tokens):
        raise ValueError(
            "there must be at least one template, and each needs at least two words"
        )
    return set().union(*tokens)


def find_matching_blocks(
    documents: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Find blocks that contain at least ``percent`` % of a template's tokens.

    Returns ``doc_id, start_word, end_word, label, containment``. A block spans the zero-based positions ``start_word``
    through ``end_word``, or to the end of its text.
    """
    occurrences = materialize(
        _find_occurrences(documents, {}, _build_vocabulary(notices)), "sightings"
    )
    matches = _match_templates(occurrences, notices, percent)
    return matches.select(
        "row_key.doc_id", "start_word", "end_word", "label", "containment"
    ).distinct()


def scan_licenses(
    documents: DataFrame,
    names: Mapping[str, str] = LICENSE_NAMES,
    notices: Sequence[LicenseNotice] = NOTICES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Detect the licences in every row of ``doc_id, text``, including duplicate rows and null IDs.

    ``n_base`` counts exact phrase matches of ``names``, ``first_word`` and ``last_word`` are the start positions of the
    first and last match, and ``base_labels`` lists their labels. ``labels`` also includes the best matching template
    per block and family, with ties broken by label. Labels are deduplicated, sorted and comma-separated. ``score`` is
    the highest containment, 1 for a name match, or 0 if nothing matches, as with a null or empty text.
    """
    occurrences = materialize(
        _find_occurrences(documents, names, _build_vocabulary(notices)), "sightings"
    )
    best_match = F.min(F.struct(-F.col("containment"), "label", "containment")).alias(
        "match"
    )
    matched = (
        _match_templates(occurrences, notices, percent)
        .groupBy("row_key", "start_word", "family")
        .agg(best_match)
        .groupBy("row_key")
        .agg(
            F.collect_set("match.label").alias("matched"),
            F.max("match.containment").alias("containment"),
        )
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return occurrences.join(matched, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").cast("long").alias("first_word"),
        F.array_max("names.start").cast("long").alias("last_word"),
        format_labels(F.col("names.label")).alias("base_labels"),
        format_labels(F.concat("names.label", F.coalesce("matched", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("names") > 0, 1.0)
        .otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )
