"""Queries that run each corpus operator with its production parameters on a directory of Parquet tables.

The directory contains `documents`, `labels`, `embeddings` and `pages`. Large outputs are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from peerlift.llm import (
    bpe,
    embedding_dedup,
    language,
    mixing,
    pii,
    search,
    simhash,
    token_store,
    toxicity,
    warc,
)
from peerlift.llm.pii_spans import IDENTIFIER
from peerlift.session import new_checkpoint_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch them via the index, and return each offset, length and CRC-32."""
    documents = read_table(spark, data_dir, "documents")
    store = token_store.write_token_store(
        documents, new_checkpoint_path(spark, "token-store"), tokenizer_path(), END_ID
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("payload").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors by cosine similarity >= 0.93, and keep the first vector of each cluster."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels, holding out one of four folds."""
    return toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~in_fold(4, 2))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its nearest labelled examples, and flag the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity_model(spark, documents, data_dir).score(documents)
    return scored.select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        get("neighbors.doc_id", 0).alias("nearest_example"),
        array_join(array_distinct("terms"), " ").alias("terms"),
    )


def round_trip_digests(documents: DataFrame) -> DataFrame:
    """Encode and decode `documents`, returning the token `ids`, token count, and SHA-256 of the ids and decoded text."""
    decoded = bpe.round_trip(documents, tokenizer_path())
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    with_digests = decoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_csv, 256)}
    )
    return with_digests.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document using the distinct-word table, and decode it using the BPE piece table."""
    return round_trip_digests(read_table(spark, data_dir, "documents")).drop("ids")


def weighted_mix(documents: DataFrame) -> mixing.Mix:
    """Split the corpus word count across sources by cyclic weights 5, 2, 1, with at most three copies per document."""
    return mixing.sample_mix(
        documents, mixing.cyclic_weights(SOURCE_WEIGHTS), share=1.0, max_copies=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return weighted_mix(read_table(spark, data_dir, "documents")).plan().drop("key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, and flag the fold (one of three) held out of training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.fit_language_model(documents.filter(~in_fold(3, 1))).predict(
        documents
    )
    return predictions.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints over three-word shingles are within Hamming distance 3."""
    documents = read_table(spark, data_dir, "documents")
    components = simhash.find_near_duplicate_documents(
        documents, SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts per rule, a digest of those spans, and all spans including discovered ones."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    rule_spans = F.filter("spans", lambda span: span["kind"] != IDENTIFIER.name)
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to Zstandard WARC files, with duplicate payloads as revisit records, and read them back."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        new_checkpoint_path(spark, "warc"),
        min_revisit_bytes=0,
    )
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 50, return the top five other vectors by integer inner product."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return search.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
