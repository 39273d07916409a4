"""Predefined jobs that each apply one operator to a corpus directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html). Each job reads only the tables it needs.
"""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_benchmark_passages
from starmart.llm.dedup.minhash import SimilarityConfig
from starmart.llm.dedup.near_duplicates import group_near_duplicates
from starmart.llm.fitting import is_held_out
from starmart.llm.html.extraction import general_model
from starmart.llm.packing import pack_documents
from starmart.llm.pii.replacement import replace_personal_data
from starmart.llm.quality import fit_quality
from starmart.llm.search import quantise, top_matches
from starmart.llm.secrets.examples import generate_synthetic_findings
from starmart.llm.secrets.scan import fit_secret_forest, scan_for_secrets
from starmart.llm.sharding import assign_shards
from starmart.llm.toxicity import fit_toxicity
from starmart.scratch import write_through

END_OF_DOCUMENT = 1
MIN_QUALITY_SCORE = 0.3
SURROGATE_KEY_SETTING = "spark.starmart.surrogates.secret"

_VOCABULARY_FILE = "word_bpe_49k.json"
_ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_table(spark, source, "labels").filter(~is_held_out())


def default_tokenizer_path() -> str:
    """Return the default vocabulary path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each document with surrogate values and report their positions.

    The secret key is read from the session config ``SURROGATE_KEY_SETTING``, which Spark redacts from its logs.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret_key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so the real values can be guessed",
            stacklevel=2,
        )
    documents_df = read_table(spark, source, "documents").select("doc_id", "text")
    pseudonymised_df = replace_personal_data(
        documents_df, (secret_key or "public key for trial runs").encode()
    )
    return pseudonymised_df.withColumn("n_surrogates", F.size("surrogates"))


def packed_pieces(
    spark: SparkSession, source: str, capacity: int = 4096, tokenizer_file: str = ""
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    return pack_documents(
        read_table(spark, source, "documents"),
        tokenizer_file or default_tokenizer_path(),
        END_OF_DOCUMENT,
        capacity,
        payload=[F.crc32("ids").alias("ids_crc32")],
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return group_near_duplicates(
        read_table(spark, source, "documents"),
        SimilarityConfig(shingle_words, threshold),
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.5
) -> DataFrame:
    """Fit a toxicity classifier, excluding the 20% holdout set, and score every document."""
    documents_df = read_table(spark, source, "documents")
    return _select_predictions(
        fit_toxicity(documents_df, read_training_labels(spark, source)).score(
            documents_df
        ),
        threshold,
    )


def quality_scores(
    spark: SparkSession, source: str, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Fit a quality classifier, excluding the 20% holdout set, and score every document."""
    documents_df = read_table(spark, source, "documents")
    return _select_predictions(
        fit_quality(documents_df, read_training_labels(spark, source)).score(
            documents_df
        ),
        threshold,
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def balanced_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Build a manifest that assigns documents to shards of similar byte size, co-locating identical texts.

    Only byte balance is guaranteed. Assignments may not be stable when the shard count increases.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    assigned_df = assign_shards(
        write_through(manifest_df), "text_hash", "size", shards, order_by=["doc_id"]
    )
    return assigned_df.drop("text_hash").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` inner-product matches for each vector whose id is a multiple of ``query_every``.

    Embeddings are quantised in steps of 1/256.
    """
    vectors_df = read_table(spark, source, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_matches(
        vectors_df.filter(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's article as plain text, removing boilerplate such as menus, adverts and comments."""
    extracted_df = general_model().extract(read_table(spark, source, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def redacted_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Redact the credentials in each document and report their positions. The ``source`` column is used as the path."""
    documents_df = read_table(spark, source, "documents").select(
        "doc_id", "text", "source"
    )
    scanned_df = scan_for_secrets(
        documents_df,
        fit_secret_forest(generate_synthetic_findings(spark)),
        path="source",
    )
    return scanned_df.select(
        "doc_id",
        "text",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
    )


def benchmark_overlap(spark: SparkSession, source: str, window: int = 10) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    documents_df, benchmark_df = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(documents_df, benchmark_df, window).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
