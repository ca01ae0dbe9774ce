"""End-to-end tests for the predefined queries and the corpus pipeline."""

from __future__ import annotations

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from tests.helpers import assert_matches_sql, assert_rows, rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_packing import count_contiguous_sequences
from tillroll.llm import queries
from tillroll.llm.exact_search import exact_top_k
from tillroll.llm.vectors import recall
from tillroll.sources.scratch import stage_as_parquet
from tillroll.sources.tables import read_table

# Generic secret type -> (regex, capture group to measure, minimum length of that group).
GENERIC_SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


@pytest.fixture(scope="module")
def texts(spark, typical_data) -> dict[int, str]:
    return dict(
        sorted(rows(read_table(spark, typical_data, "documents"), "doc_id", "text"))
    )


@pytest.fixture(scope="module")
def token_ids(texts, plain_ids) -> dict[int, list[int]]:
    return {doc_id: plain_ids(text) for doc_id, text in texts.items()}


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generic_spans(text: str) -> list[str]:
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            GENERIC_SECRETS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(spans)]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_neighbours, queries.EXACT_NEIGHBOURS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, typical_data, query, statement):
    assert_matches_sql(query(spark, typical_data), statement, typical_data)


def test_packed_documents(spark, typical_data, token_ids):
    packed_df = queries.packed_documents(spark, typical_data)
    n_tokens = sum(map(len, token_ids.values()))
    pieces = rows(packed_df, "doc_id", "start", "length", "ids_crc32")
    assert all(
        crc32(token_ids[n][start:][:length]) == crc for n, start, length, crc in pieces
    )
    assert sum(length for _, _, length, _ in pieces) == n_tokens
    assert count_contiguous_sequences(packed_df, 1024) < 1.005 * n_tokens / 1024


def test_stored_tokens(spark, typical_data, token_ids):
    sizes = list(map(len, token_ids.values()))
    expected = zip(
        token_ids, accumulate(sizes, initial=0), sizes, map(crc32, token_ids.values())
    )
    assert_rows(queries.stored_tokens(spark, typical_data), expected)


def test_bpe_round_trip(spark, typical_data, texts, token_ids):
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, (*ids, _) in token_ids.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, typical_data), expected)


def test_secret_spans(spark, typical_data, texts):
    spans_by_id = {
        doc_id: ",".join(generic_spans(text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, *map(spans.count, GENERIC_SECRETS), sha256(spans), spans)
        for doc_id, spans in spans_by_id.items()
    ]
    assert_rows(queries.secret_spans(spark, typical_data), expected)


def test_approximate_neighbours(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = read_table(spark, data_dir, "embeddings")
    exact_df = exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
    assert recall(queries.approximate_neighbours(spark, data_dir), exact_df) > 0.93


@pytest.mark.parametrize(
    "query, label, n_folds, fold",
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, typical_data, tmp_path, query, label, n_folds, fold
):
    labels = read_table(spark, typical_data, "labels")
    y_true = dict(rows(labels, "doc_id", label))
    scores = rows(query(spark, typical_data))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % n_folds == fold)
        for n, held_out, *_ in scores
    )
    assert (
        np.mean(
            [
                y_true[n] == y_pred
                for n, held_out, _, y_pred in scores
                if held_out and n in y_true
            ]
        )
        > 0.96
    )

    flip_expr = f"IF(crc32(string(doc_id)) % {n_folds} = {fold}, 1 - {label}, {label}) AS {label}"
    labels.selectExpr("doc_id", flip_expr).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, typical_data, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(query(spark, str(tmp_path)), scores, tolerance=1e-6)


def test_each_pipeline_stage_takes_effect(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    labels = {
        row.doc_id: row for row in read_table(spark, data_dir, "labels").collect()
    }
    outputs = {"start": dict(rows(docs, "doc_id", "text"))}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage_as_parquet(stage(spark, docs, data_dir), name)
        assert result_df.dtypes == docs.dtypes
        docs, outputs[name] = result_df, dict(rows(result_df, "doc_id", "text"))

    def get_dropped_labels(prev_stage: str, stage: str, label: str) -> set[int]:
        return {
            labels[n][label]
            for n in labels.keys() & outputs[prev_stage].keys() - outputs[stage].keys()
        }

    assert get_dropped_labels("start", "toxicity", "toxic") == {1}
    assert get_dropped_labels("toxicity", "quality", "quality") == {0}
    groups = brute_force_groups(outputs["quality"], 80)
    assert (
        set(outputs["near_duplicates"])
        == set(outputs["secrets"])
        == {row[2] for row in groups}
    )
    assert any(map(generic_spans, outputs["near_duplicates"].values()))
    assert not any(map(generic_spans, outputs["secrets"].values()))
    assert docs.filter("n_chars != length(text)").count() == 0
    assert_rows(
        corpus_pipeline.run(spark, data_dir), rows(queries.packing_layout(docs))
    )


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tmp_path, corpus):
    docs = request.getfixturevalue(corpus)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert_rows(
        packed_df.select("doc_id"),
        docs.filter("doc_id != 5").select("doc_id").distinct().collect(),
    )
