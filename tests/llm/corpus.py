"""Small test corpora. All words, insults and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gor",
    "ha",
    "ké",
    "lu",
    "mon",
    "na",
    "pre",
    "ri",
    "so",
    "tü",
    "vel",
)
# Names of the operators' intermediate and output columns, used to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "a",
        "b",
        "block",
        "bucket",
        "clean_parts",
        "count",
        "digest",
        "end",
        "ids",
        "kept",
        "kind",
    ),
    *("length", "node", "odd.name", "of", "passed", "payload", "rank", "row", "score"),
    *("scored_text", "shard", "start", "target", "votes"),
)
edge_case_texts = strategies.lists(
    strategies.sampled_from(
        [
            *(
                " ",
                " ",
                "  ",
                "\n",
                "\n",
                "\r\n",
                "\t",
                "\x0b",
                "\x1c",
                "\x85",
                "\xa0",
                "\u2003",
            ),
            *(
                "\u3000",
                "\u200b",
                "\u180e",
                "\0",
                "a",
                "The",
                "é",
                "e\u0301",
                "ß",
                "語",
                "🛒",
                "7",
            ),
            *("42", "½", "'", "'s", "'ll", "'S", ".", ",", "!?", "-", "<|endoftext|>"),
        ]
    ),
    max_size=25,
).map("".join)


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(n_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


LONG_TEXT = generate_text(random.Random(0), 40_000)
EDGE_CASE_DOCUMENTS = [
    (-5, "Negative id."),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "Twice the same."),
    (4, "Twice the same."),
    (5, "Twice the same."),
    (None, "Without an id."),
    (6, "語 🛒 <|endoftext|> \0"),
    (2**62, LONG_TEXT),
]
EDGE_CASE_TEXTS_BY_ID = {
    doc_id: text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id is not None
}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table).coalesce(3))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type=pa.float64()
) -> DataFrame:
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
