"""Small test corpora. All texts and addresses are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from adshelf.schemas import INT, LONG, STRING, build_schema
from tests.support import create_arrow_table, create_df

TEXTS = build_schema(doc_id=LONG, text=STRING)
DOCUMENTS = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
PAGES = build_schema(page_id=LONG, url=STRING, html=STRING)
EMBEDDINGS = build_schema(vec_id=LONG, embedding=ArrayType(FloatType()))
TABLES = {
    "documents": DOCUMENTS,
    "labels": build_schema(doc_id=LONG, quality=INT, toxic=INT),
    "pages": PAGES,
    "embeddings": EMBEDDINGS,
}

SYLLABLES_BY_LANGUAGE = {
    "en": ["th", "ing", "ou", "wh", "ed", "ly"],
    "de": ["sch", "ung", "ei", "tz", "ü", "ch"],
    "fr": ["eau", "é", "oi", "que", "ç", "ais"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label score rank row_key digest rule token kind words line lines key host domain language confidence copies row "
    "decision region weight load size length start ids shard posterior rate kept component_id _salt col"
).split()


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n",
    "one",
    "ONE\n",
    "É",
    "é",
    "a\u00a0b c\x1cd e\x0bf\x00g \U0001f45f",
    "under the MIT\nLicense<|endoftext|> it's  ",
    "x" * 20_000,
    generate_text("long", 30_000),
    generate_text("long", 30_000) + " and more",
]


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that conflict with the operators' internal names."""
    return with_conflicting_columns(create_df(spark, TEXTS, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in all non-id columns, edge-case texts, exact and near duplicates, source skew and boilerplate."""
    base_texts = [
        (generate_text(i, 60, language), language)
        for i in range(15)
        for language in SYLLABLES_BY_LANGUAGE
    ]
    labelled_texts = [
        (f"Accept cookies\n{text}\n\n Accept cookies\r", language)
        for text, language in base_texts
    ]
    labelled_texts += [
        (apply_random_edits(base_texts[0][0], i % 3, i), "en") for i in range(20)
    ]
    labelled_texts += [(text, None) for text in EDGE_CASE_TEXTS]
    documents = [
        (
            i - 5,
            text,
            language,
            [None, "hot", f"site{i}"][i % 3],
            len(text) if text else None,
        )
        for i, (text, language) in enumerate(labelled_texts)
    ]
    urls = [
        None,
        "",
        "bare",
        "HTTP://WWW.Example.COM/en/x",
        "https://a.net/fr/?q#f",
        "ftp://casino.org",
        "x://com",
    ]
    markup = [
        None,
        "",
        f"<html lang='DE-at'><script>{base_texts[0][0]}</script>{base_texts[1][0]}",
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, 2.0],
        [1.0, 2.0],
        [2.0, 1.0],
        [1.0],
    ]
    return {
        "documents": documents,
        "labels": [
            (doc_id, [1, 1, 0, None][doc_id % 4], [0, 0, 0, 1, None][doc_id % 5])
            for doc_id in range(-5, 90)
        ],
        "pages": [
            (page_id, url, markup[page_id % 3]) for page_id, url in enumerate(urls * 2)
        ],
        "embeddings": [(100 * i, vector) for i, vector in enumerate(vectors)],
    }


def write_tables(folder: str, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return folder
