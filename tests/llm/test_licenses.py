"""Tests that the filtered join finds exactly the same blocks as a brute-force comparison of blocks and templates."""

import random
import re

import pytest

from adshelf.llm.license_notices import LICENSE_NAMES, NOTICES
from adshelf.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, create_texts_df
from tests.support import to_multiset


def tokenize_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def get_bigrams(words):
    return set(zip(words, words[1:]))


def generate_partial_notices():
    """Yield license notices with random words dropped, embedded at varying offsets in synthetic text."""
    rng = random.Random(1)
    for i, notice in enumerate(NOTICES * 6):
        sampled_words = [word for word in notice.text.split() if rng.random() > 0.08]
        yield f"{generate_text(i, rng.randrange(70))} {rng.choice([' ', chr(10)]).join(sampled_words)} {generate_text(-i, 30)}"


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_matches_equal_brute_force(spark, percent):
    documents = list(enumerate(generate_partial_notices()))
    expected = set()
    stride = max(len(tokenize_words(notice.text)) for notice in NOTICES)
    for doc_id, text in documents:
        words = tokenize_words(text)
        for start in range(0, len(words) - 1, stride):
            block = get_bigrams(words[start : start + 2 * stride + 1])
            for notice in NOTICES:
                template = get_bigrams(tokenize_words(notice.text))
                if 100 * (overlap := len(block & template)) >= percent * len(template):
                    expected.add(
                        (
                            doc_id,
                            start,
                            start + 2 * stride,
                            notice.label,
                            overlap / len(template),
                        )
                    )
    assert len(expected) > 50
    assert to_multiset(
        find_matching_blocks(create_texts_df(spark, documents), percent=percent)
    ) == to_multiset(expected)


def test_counts_license_names_matching_consecutive_words(spark):
    texts = [
        "MIT license, mit_LICENSE; general public\nlicense",
        "submit license",
        "éMIT license",
    ]
    texts += ["apache", "MİT license"]
    documents = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        (None, texts[0]),
        (len(EDGE_CASE_TEXTS), texts[0]),
    ]

    def build_expected_row(doc_id, text):
        words = tokenize_words(text)
        matches = [
            (start, label)
            for name, label in LICENSE_NAMES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            first_start,
            last_start,
            labels,
            labels,
            float(bool(matches)),
        )

    assert to_multiset(scan_licenses(create_texts_df(spark, documents))) == to_multiset(
        build_expected_row(*document) for document in documents
    )


def test_template_matching_adds_best_label_per_license_family(spark):
    expected_labels = {
        "Licensed under CC BY-NC 4.0. All rights\nreserved.": "all-rights-reserved,cc-by-nc",
        "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and associated "
        "documentation files": "mit",
        "It is licensed under the GNU Lesser General Public License.": "gpl,lgpl",
        "Released under the BSD license; all other rights are reserved.": "",
    }
    results = (
        scan_licenses(create_texts_df(spark, enumerate(expected_labels)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in results] == list(expected_labels.values())
    assert [round(row.score, 2) for row in results] == [1, 0.84, 1, 0]
