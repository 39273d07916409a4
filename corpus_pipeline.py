"""Pipeline that converts a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the corpus directory containing the labels and benchmark. Each result is materialized as Parquet in
the shared directory, so losing an executor only requires recomputing part of one stage.

All stages except the last preserve their input columns. Handling of nulls, empty and long texts, ties
and duplicate rows is documented on each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.dedup.near_duplicates import drop_near_duplicates
from starmart.llm.jobs import (
    END_OF_DOCUMENT,
    MIN_QUALITY_SCORE,
    default_tokenizer_path,
    read_table,
    read_training_labels,
)
from starmart.llm.packing import pack_documents
from starmart.llm.quality import fit_quality
from starmart.llm.secrets.examples import generate_synthetic_findings
from starmart.llm.secrets.scan import fit_secret_forest, scan_for_secrets
from starmart.scratch import write_through


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including null and blank texts. Keep all rows if there are no labels."""
    model = fit_quality(docs, read_training_labels(spark, sf_dir))
    scored = model.score(docs.select("text", F.struct("*").alias("row")))
    return scored.filter(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping each cluster's lowest ID. Keep all texts with no words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the modified texts. No rows are dropped."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    path = F.col("source") if "source" in docs.columns else F.lit("")
    scanned = scan_for_secrets(
        docs.select("text", path.alias("path"), F.struct("*").alias("row")),
        forest,
        "path",
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.size("secrets") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return scanned.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a sequence of up to 4,096 tokens."""
    payload = [F.crc32("ids").alias("ids_crc32"), "ids"]
    chunks = pack_documents(
        docs, default_tokenizer_path(), END_OF_DOCUMENT, payload=payload
    )
    return chunks.select(*chunks.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table of a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs
