"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the full output of the previous stage. All but the last
return the retained rows with all their columns. ``sf_dir`` is a folder of tables, described in ``adshelf.llm.queries``.

The first stage drops null and empty texts. Every stage but the last deduplicates rows and drops those with a null
``doc_id``; other nulls and extra columns pass through unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshelf.llm import queries
from adshelf.llm.decisions import replicate_documents
from adshelf.llm.exact_dedup import DigestIndex
from adshelf.llm.jaccard_join import find_near_duplicate_groups
from adshelf.llm.language import fit_text_model, identify_languages
from adshelf.llm.mixing import mix_domains
from adshelf.llm.packing import pack_documents
from adshelf.sources.files import materialize, create_scratch_folder

# Fraction of tokens to keep. Mixing downsamples overrepresented languages and never reintroduces duplicates.
MIX_VOLUME = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents whose language is identified, and write that language into ``lang``."""
    training_docs = queries.read_table(spark, sf_dir, "documents")
    model = fit_text_model(training_docs, queries.select_labels(training_docs, "lang"))
    predictions = identify_languages(queries.extract_document_features(docs), model)
    return replicate_documents(
        docs, predictions, F.col("accepted"), lang=F.col("language")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    index = DigestIndex.open(spark, create_scratch_folder(spark, "digests"))
    return replicate_documents(docs, index.deduplicate([docs]), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return replicate_documents(
        docs, find_near_duplicate_groups(docs), F.col("doc_id") == F.col("component_id")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement so that every language has its target share of the tokens."""
    classifier = queries.fit_language_domain_classifier(
        spark, sf_dir, queries.read_table(spark, sf_dir, "documents")
    )
    mix = mix_domains(
        docs, classifier, queries.LANGUAGE_TARGETS, MIX_VOLUME, max_rate=1.0
    )
    return replicate_documents(docs, mix, F.col("copies"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position, token ids and their checksum."""
    return queries.build_piece_manifest(pack_documents(docs), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet to the shared folder and read back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
