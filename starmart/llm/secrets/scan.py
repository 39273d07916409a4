"""Detects credentials in text using a high-recall regex and a random forest that filters out false positives.

Candidate extraction, feature extraction, scoring and redaction are all row-level expressions, so a scan
runs in a single pass inside the JVM, without a shuffle or a Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.secrets.candidates import CANDIDATE_PATTERN, features
from starmart.llm.secrets.forest import Forest
from starmart.scratch import write_through

MASK = "[SECRET]"


def fit_secret_forest(
    findings: DataFrame,
    num_trees: int = 16,
    max_depth: int = 8,
    max_examples: int = 100_000,
) -> Forest:
    """Train a random forest on at most ``max_examples`` labelled findings ``(value, before, after, path, is_secret)``.

    ``before`` and ``after`` are the text around the value. Rows with a null value or label are dropped, and
    other nulls are treated as empty strings. With no negative examples, every candidate is classified as a secret.
    """
    text_cols = [
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    ]
    labelled_df = findings.dropna(subset=["value", "is_secret"])
    sample_df = labelled_df.orderBy(F.xxhash64(*text_cols)).limit(max_examples)
    train_df = sample_df.select(
        features(*text_cols).alias("features"),
        F.col("is_secret").cast("boolean").alias("label"),
    )
    return Forest.fit(write_through(train_df), num_trees, max_depth)


def scan_for_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, and add ``n_candidates`` and ``secrets`` columns.

    ``secrets`` lists ``(start, length, score)`` for every candidate that scores at least ``threshold``, using
    0-based character offsets into the original text. ``path`` names the column holding each text's source path.

    A null text stays null and, like an empty one, has no candidates. A null path provides no signal. Texts
    are scanned in full, and each input row produces one output row, including duplicates.
    """
    path_col = F.col(path).cast("string") if path else F.lit("")
    text = F.coalesce("text", F.lit(""))
    values = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    df = documents.select(
        F.struct("*").alias("row"),
        text.alias("text"),
        path_col.alias("path"),
        values.alias("values"),
    )

    # Gaps are the text before, between and after the candidates. Most texts have no candidates and skip this regex pass.
    has_candidates = F.size("values") > 0
    df = df.withColumn(
        "gaps",
        F.when(has_candidates, F.split("text", CANDIDATE_PATTERN)).otherwise(
            F.array(F.lit(""))
        ),
    )
    gaps, scores = F.col("gaps"), F.col("scores")

    def extract_features(value: Column, i: Column) -> Column:
        # The preceding word may itself be a candidate, as in "Authorization: Bearer ...".
        before = F.concat_ws("", F.get("values", i - 1), gaps[i])
        return features(value, before, gaps[i + 1], F.col("path"))

    df = df.withColumn("features", F.transform("values", extract_features))
    df = df.withColumn("scores", forest.probabilities("features"))

    masked = F.transform(
        "values", lambda value, i: F.when(scores[i] >= threshold, MASK).otherwise(value)
    )
    redacted = F.array_join(
        F.zip_with(gaps, masked, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.array_max(scores) >= threshold, redacted).otherwise(
                F.col("row.text")
            ),
        )
        .withField("n_candidates", F.size("values"))
        .withField(
            "secrets",
            _locate_secrets(F.arrays_zip("gaps", "values", "scores"), threshold),
        )
    )
    return df.select(F.inline(F.array(row)))


def _locate_secrets(candidates: Column, threshold: float) -> Column:
    """Return ``(start, length, score)`` for each secret, accumulating character offsets over gaps and candidates."""

    def add_candidate(acc: Column, candidate: Column) -> Column:
        start = acc["position"] + F.length(candidate["gaps"])
        length = F.length(candidate["values"])
        secret = F.struct(
            start.alias("start"),
            length.alias("length"),
            candidate["scores"].alias("score"),
        )
        appended = F.when(
            candidate["scores"] >= threshold, F.array_append(acc["secrets"], secret)
        )
        return F.struct(
            (start + length).alias("position"),
            appended.otherwise(acc["secrets"]).alias("secrets"),
        )

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<position: int, secrets: array<struct<start: int, length: int, score: double>>>"
    )
    return F.aggregate(candidates, initial_state, add_candidate)["secrets"]
