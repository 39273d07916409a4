"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# No combination of these syllables spells a first name or an insult.
_SYLLABLES = "ba de fi go hu ka le nu pe ri sa te vu wa ze an el in or us".split()

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    row key size bytes count number part share cluster block blocks tile node peer lowest kept component_id sketch
    label score line_scores digest text_hash new retries surrogates values gaps features scores secrets path n_words
    hit_words item_ids shard slot piece start length ids fill offset sequence_id target shift _block _origin
""".split()


def words(count: int, seed: object) -> list[str]:
    """Generate ``count`` synthetic words from the given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(word_count: int, seed: object) -> str:
    """Generate a single line of synthetic sentences with ``word_count`` words in total."""
    rng = random.Random(str(seed))
    remaining_words = words(word_count, seed)
    sentences = []
    while remaining_words:
        sentence = [
            remaining_words.pop()
            for _ in range(min(rng.randint(4, 14), len(remaining_words)))
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def tokenizer_file(filename: str = "word_bpe_49k.json") -> str:
    """Return the path of a public vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


VERY_LONG_TEXT = "\n".join(make_prose(100, ("long", i)) for i in range(4000))

# Covers null IDs and texts; empty, blank and very long texts; duplicate texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, VERY_LONG_TEXT),
    (5, make_prose(40, "twin")),
    (6, make_prose(40, "twin")),
    *[(7, make_prose(30, "repeat"))] * 2,
    (8, "Ünïcödé \U0001f600 日本語 \x00 text"),
    (None, make_prose(20, "anonymous")),
    (None, None),
]
