"""Queries with the signature `(spark, data_dir)` that run each operator on a full table.

The input tables are `documents`, `labels`, `embeddings` and `pages`. Large outputs such as token
ids and payloads are returned as digests, so results are cheap to compare across runs or systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, quality, toxicity
from tillroll.llm.exact_search import exact_top_k, quantize_vectors
from tillroll.llm.graph_search import search_graph
from tillroll.llm.minhash import SimilarityConfig
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.neighbour_graph import build_graph
from tillroll.llm.packing import split_into_pieces, pack
from tillroll.llm.secret_scan import BASE_RULES, RULES, find_secrets
from tillroll.llm.token_store import read_tokens, write_tokens
from tillroll.llm.tokenizer import vocabulary_file
from tillroll.llm.warc import read_archives, resolve_revisits, write_archives
from tillroll.sources.scratch import new_scratch_path, stage_as_parquet
from tillroll.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
SEQUENCE_TOKENS = 1024


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return `doc_id, piece, start, length, ids_crc32, sequence_id, offset`."""
    pieces = split_into_pieces(
        docs, vocabulary_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return _select_predictions(scores, _toxicity_held_out(), toxicity.THRESHOLD)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~_toxicity_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, train_quality_model(docs, data_dir))
    return _select_predictions(scores, _quality_held_out(), quality.THRESHOLD)


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.RuleEnsemble:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality(docs, labels.filter(~_quality_held_out()))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours of every 100th vector, quantized to 1/1024."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"), 1024)
    return exact_top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours found by graph search for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_graph(vectors.filter("vec_id % 20 = 0"), build_graph(vectors), 20)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return a summary of each."""
    folder = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(docs, folder, vocabulary_file(TOKENIZER), END_ID)
    return (
        read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = vocabulary_file(RANKS)
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return a summary of each."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    captures = read_archives(files).withColumns(payload_columns).drop("payload", "url")
    resolved = resolve_revisits(
        stage_as_parquet(captures, "captures"), *payload_columns
    )
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
              THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, plus counts and a digest for base rules."""
    docs = read_table(spark, data_dir, "documents")
    kinds = [rule.kind for rule in RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]
    span = F.struct(
        "start",
        F.array_position(F.lit(kinds), F.col("kind")),
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    # Add a null-span row per document so that documents without secrets stay in the result.
    all_doc_ids = docs.select(F.col("doc_id").cast("long")).dropna()
    return (
        find_secrets(docs)
        .unionByName(all_doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(
                concat_span_labels(F.when(F.col("kind").isin(base_kinds), span)), 256
            ).alias("base_sha256"),
            concat_span_labels(F.when(F.col("kind").isNotNull(), span)).alias("spans"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs with at least 85% Jaccard similarity of 5-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def _toxicity_held_out() -> Column:
    return _assign_fold(4) == 2


def _quality_held_out() -> Column:
    return _assign_fold(3) == 1


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
