"""Queries that run each corpus operator on its full table with production settings, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
)

from offerlens.llm.bpe import encode_texts
from offerlens.llm.corpus import read_corpus_table
from offerlens.llm.embedding_dedup import SearchConfig, find_embedding_duplicates
from offerlens.llm.exact_dedup import find_exact_duplicates
from offerlens.llm.html_extraction import extract_main_text
from offerlens.llm.packing import encode_and_split_documents, pack_pieces
from offerlens.llm.sharding import shuffle_into_shards, write_shards
from offerlens.llm.simhash import find_simhash_duplicates
from offerlens.llm.token_store import TokenStore
from offerlens.llm.tokenizing import resolve_tokenizer_path
from offerlens.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from offerlens.scratch import new_folder_path

N_SHARDS = 16
SHUFFLE_SEED = 42
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 2048
MIN_COSINE = 0.98
# Tokenizer files and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def shuffle_and_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row counts, write them, and return a manifest of the written rows."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS, SHUFFLE_SEED
    )
    text = coalesce("text", lit("")).cast("binary")
    return write_shards(sharded, new_folder_path(spark, "shards")).select(
        "doc_id",
        (octet_length(text) + 1).cast("long").alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def compute_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = find_simhash_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into as few 2,048-token sequences as possible, and return each piece's sequence and offset."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Build the ``pack_documents`` output for any DataFrame of documents."""
    pieces = encode_and_split_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, BYTE_END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def flag_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the documents with identical text and identify which one is kept."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def tokenize_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as wavelet matrices, read the files back, and return one row per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs,
        new_folder_path(spark, "tokens"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        WORD_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused",
    )


def compute_embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.98, and keep the first of each group."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), SearchConfig(MIN_COSINE)
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation.

    ``predicted`` uses the same threshold for all documents, while ``rejected`` uses a per-language threshold.
    """
    scored = classify_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
