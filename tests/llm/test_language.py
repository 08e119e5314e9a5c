"""Tests that markup and related pages determine the language only for ambiguous text. All pages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adshelf.llm import queries
from adshelf.llm.language import (
    fit_text_model,
    identify_languages,
    extract_page_features,
)
from adshelf.llm.language_model import TrigramModel
from adshelf.llm.samples import sample_training_documents
from tests.llm.corpus import (
    PAGES,
    SYLLABLES_BY_LANGUAGE,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, get_physical_plan

AMBIGUOUS_TEXT = "hotel"


@pytest.fixture(scope="module")
def model():
    training_texts = [
        generate_text(0, 2000, language)[:6000] + f" {AMBIGUOUS_TEXT}" * 50
        for language in SYLLABLES_BY_LANGUAGE
    ]
    return TrigramModel.count(
        pa.array(training_texts), pa.array(list(SYLLABLES_BY_LANGUAGE))
    )


def generate_site_pages(host, language, num_pages, markup="<html>"):
    return [
        (None, f"http://{host}/{i}", markup + generate_text(i, 40, language))
        for i in range(num_pages)
    ]


def predict_page_languages(spark, model, pages):
    features = with_conflicting_columns(
        extract_page_features(with_conflicting_columns(create_df(spark, PAGES, pages)))
    )
    rows = identify_languages(features, model, ["page_id"]).collect()
    assert len(rows) == len(pages) and all(0 < row.confidence <= 1 for row in rows)
    return {row.page_id: row for row in rows}


def test_each_feature_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    corpus = (
        generate_site_pages("news.com", "en", 200)
        + generate_site_pages("a.de", "de", 40)
        + generate_site_pages("www.b.com", "fr", 40)
    )
    corpus += generate_site_pages("kontakt.b.com", "de", 20)
    expected = {
        ("http://unseen.org/", AMBIGUOUS_TEXT): "en",
        ("http://unseen.org/x", f'<HTML class="x" LANG="fr-CA">{AMBIGUOUS_TEXT}'): "fr",
        ("http://unseen.de/", AMBIGUOUS_TEXT): "de",
        ("http://unseen.b.com/", AMBIGUOUS_TEXT): "fr",
        ("http://user@kontakt.b.com:8080/", AMBIGUOUS_TEXT): "de",
        (
            "http://a.de/x",
            f"<html lang=de><style>{generate_text(1, 99, 'de')}</style><p>{generate_text(1, 20, 'fr')}",
        ): "fr",
    }
    predictions = predict_page_languages(
        spark,
        model,
        corpus + [(page_id, *page) for page_id, page in enumerate(expected)],
    )
    assert [predictions[page_id].language for page_id in range(len(expected))] == list(
        expected.values()
    )


def test_overrides_declared_language_when_corpus_contradicts_it(spark, model):
    corpus = generate_site_pages(
        "a.com", "de", 60, '<html lang="en">'
    ) + generate_site_pages("b.com", "en", 60)
    assert (
        predict_page_languages(
            spark, model, [*corpus, (1, None, f'<html lang="en">{AMBIGUOUS_TEXT}')]
        )[1].language
        == "de"
    )


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, model):
    markup = [
        None,
        "",
        "<html lang=en>123 ...",
        "это совсем другой язык и письмо",
        AMBIGUOUS_TEXT,
        generate_text(1, 50_000),
    ]
    pages = [(page_id, None, html) for page_id, html in enumerate(markup)]
    predictions = predict_page_languages(
        spark,
        model,
        pages
        + pages[:1]
        + generate_site_pages("a.de", "de", 1)
        + generate_site_pages("a.fr", "fr", 1),
    )
    assert [predictions[page_id].accepted for page_id in range(6)] == [False] * 5 + [
        True
    ]
    assert predictions[0].text_language == predictions[3].language == "und"


def test_filtering_predictions_keeps_physical_plan_small(spark, model):
    predictions = identify_languages(
        extract_page_features(
            create_df(spark, PAGES, generate_site_pages("a.de", "de", 3))
        ),
        model,
        ["page_id"],
    )
    assert len(get_physical_plan(predictions.where("accepted"))) < 5 * len(
        get_physical_plan(predictions)
    )


def test_held_out_documents_are_identified(spark, medium_tables):
    documents = queries.read_table(spark, medium_tables, "documents")
    is_training = F.col("doc_id") % 2 == 0
    model = fit_text_model(
        documents, queries.select_labels(documents.where(is_training), "lang")
    )
    predictions = identify_languages(
        queries.extract_document_features(documents.where(~is_training)), model
    ).join(documents, "doc_id")
    assert (
        np.mean(
            [row.accepted and row.language == row.lang for row in predictions.collect()]
        )
        > 0.98
    )


def test_training_sample_is_balanced_and_respects_row_and_size_limits(spark):
    documents = create_texts_df(
        spark,
        [
            (doc_id, "x" * (10_000 if doc_id % 7 == 0 else 100))
            for doc_id in range(2000)
        ],
    )
    labels = queries.select_labels(documents, F.col("doc_id") < 100)
    label_counts = to_multiset(
        sample_training_documents(documents, labels, 100, 10**6).select("label")
    )
    assert label_counts.total() == 100 and min(label_counts.values()) > 35
    assert to_multiset(
        sample_training_documents(documents, labels, 100, 3000).select(F.length("text"))
    ) == to_multiset([(100,)] * 30)
