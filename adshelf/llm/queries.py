"""Corpus operators with their production settings, as ``(spark, sf_dir)`` queries over a directory of tables.

``documents``    ``doc_id, text, lang, source, n_chars``
``labels``       ``doc_id, quality, toxic``, for a subset of the documents
``pages``        ``page_id, url, html``
``embeddings``   ``vec_id, embedding``

Queries that can be expressed in SQL are followed by their DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.llm import language, neighbours
from adshelf.llm.columns import create_literal_df
from adshelf.llm.domains import DomainClassifier
from adshelf.llm.exact_dedup import DigestIndex
from adshelf.llm.jaccard_join import find_near_duplicate_groups
from adshelf.llm.licenses import scan_licenses
from adshelf.llm.line_dedup import MIN_SITES, remove_boilerplate
from adshelf.llm.mixing import mix_domains
from adshelf.llm.packing import ids_checksum, pack_documents
from adshelf.llm.toxicity import fit_toxicity, score_toxicity
from adshelf.llm.url_filter import (
    ALLOW,
    BLOCK,
    PATTERN_RULE,
    SITE_RULE,
    apply_url_rules,
)
from adshelf.operators.frames import union_with_label
from adshelf.sources.files import create_scratch_folder

# Sites to allow or block, plus gambling, adult, spam and tracking URL patterns for all other sites.
URL_RULES = (
    (SITE_RULE, "com/", ALLOW),
    (SITE_RULE, "example.com/en/", BLOCK),
    (SITE_RULE, "www.example.com/en/", ALLOW),
    (SITE_RULE, "net/es/", BLOCK),
    (SITE_RULE, "net/fr/", BLOCK),
    (PATTERN_RULE, "^casino^", BLOCK),
    (PATTERN_RULE, "^bets^", BLOCK),
    (PATTERN_RULE, "^poker^", BLOCK),
    (PATTERN_RULE, "^adult^", BLOCK),
    (PATTERN_RULE, "^adult^education^", ALLOW),
    (PATTERN_RULE, "^xxx^", BLOCK),
    (PATTERN_RULE, "^cheap^*pills^", BLOCK),
    (PATTERN_RULE, "^spam^", BLOCK),
    (PATTERN_RULE, "^ads^track", BLOCK),
    (PATTERN_RULE, "/wp-login.php^", BLOCK),
)

# Each language's share of the tokens in the training mix.
LANGUAGE_TARGETS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

QUERY_EVERY = 100


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def select_labels(df: DataFrame, label: Column | str) -> DataFrame:
    """Select ``doc_id, label``, the schema the classifiers expect."""
    return df.select("doc_id", label).toDF("doc_id", "label")


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Prepare documents for ``identify_languages``. They have no markup, and ``source`` is used as the host."""
    return documents.select(
        "doc_id", "text", F.lit("").alias("declared"), F.col("source").alias("host")
    )


def fit_language_domain_classifier(
    spark: SparkSession, sf_dir: str, documents: DataFrame
) -> DomainClassifier:
    """Fit a language classifier on the ``documents`` that the labels table marks as high quality."""
    high_quality_df = read_table(spark, sf_dir, "labels").where(F.col("quality") == 1)
    return DomainClassifier.fit(
        documents,
        select_labels(documents, "lang").join(high_quality_df, "doc_id", "left_semi"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    rules = create_literal_df(
        spark, "kind string, rule string, action string", URL_RULES
    )
    return apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


URL_VERDICTS_SQL = rf"""
WITH rules(kind, rule, action) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
    FROM pages),
addresses AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path AS path, part.query AS query
    FROM parts),
winners AS (
    SELECT page_id, kind, rule, action FROM addresses, rules
    WHERE CASE kind
        WHEN 'site' THEN ends_with('.' || host, '.' || split_part(rule, '/', 1))
                     AND starts_with(path, substr(rule, strpos(rule, '/')))
        ELSE regexp_matches(' ' || host || path || query || ' ',
                            replace(replace(replace(rule, '.', '\.'), '*', '.*'), '^', '[^a-z0-9]'), 'is') END
    QUALIFY row_number() OVER (PARTITION BY page_id, kind ORDER BY length(rule) DESC, action DESC, rule DESC) = 1)
SELECT page_id, host, path, site.rule, coalesce(site.action, found.action, 'allow') AS verdict, found.rule AS pattern
FROM addresses
LEFT JOIN (FROM winners WHERE kind = 'site') site USING (page_id)
LEFT JOIN (FROM winners WHERE kind = 'pattern') found USING (page_id)
"""


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return the pieces with a checksum of their token ids."""
    return build_piece_manifest(pack_documents(read_table(spark, sf_dir, "documents")))


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the packed pieces with ``ids`` replaced by ``ids_crc32``, followed by ``extra_cols``."""
    checksum = ids_checksum().alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def boilerplate_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    return remove_boilerplate(read_table(spark, sf_dir, "documents"))


BOILERPLATE_REMOVAL_SQL = rf"""
WITH split AS (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM split)),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= {MIN_SITES} AS goes FROM lines)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text, count(*) AS n_lines,
       coalesce(list(line_no ORDER BY line_no) FILTER (goes), []) AS removed_lines
FROM judged GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a 75% Jaccard threshold."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM split WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def domain_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count for the target language mix at the current corpus size."""
    documents = read_table(spark, sf_dir, "documents")
    return mix_domains(
        documents,
        fit_language_domain_classifier(spark, sf_dir, documents),
        LANGUAGE_TARGETS,
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter are ``held_out``: their labels are excluded from training."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(
        documents,
        select_labels(read_table(spark, sf_dir, "labels").where(~is_held_out), "toxic"),
    )
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "witness"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, and mark the largest id in each group as the one to keep.

    Documents with ids above the mean seed a new index, and the rest are deduplicated against it and appended.
    """
    documents = read_table(spark, sf_dir, "documents")
    [(mean_id,)] = documents.agg(F.avg("doc_id")).collect()
    is_newer = F.coalesce(F.col("doc_id") > int(mean_id or 0), F.lit(False))
    index = DigestIndex.open(spark, create_scratch_folder(spark, "digests"))
    return index.deduplicate([documents.where(is_newer), documents.where(~is_newer)])


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and page. ``kind`` gives the row type; the other type's id is null."""
    documents = read_table(spark, sf_dir, "documents")
    pages = language.extract_page_features(read_table(spark, sf_dir, "pages"))
    features_df = union_with_label(
        "kind", {"document": extract_document_features(documents), "page": pages}
    )
    model = language.fit_text_model(documents, select_labels(documents, "lang"))
    return language.identify_languages(
        features_df, model, ["kind", "doc_id", "page_id"]
    )
