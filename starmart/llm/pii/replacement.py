"""Pseudonymises a corpus with a one-to-one mapping from PII entities to surrogates.

The first pass extracts the distinct entities and generates a surrogate for each, retrying if it collides with
a real value anywhere in the corpus or with another entity's surrogate. The second pass rewrites the texts. It
regenerates the surrogates from the key, so only the few entities that needed a retry are joined back.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.pii.detection import Mention, find_mentions
from starmart.llm.pii.generation import (
    ATTEMPTS_PER_FORMAT,
    SurrogateGenerator,
    normalise_mention,
    get_format_mask,
    apply_mention_format,
)
from starmart.llm.tasks import apply_text_udf, to_valid_utf8, slice_by_bytes
from starmart.operators.joins import broadcast_if_small, lookup
from starmart.scratch import write_through

_MAX_ATTEMPTS = 1000
_ENTITIES_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "kind": pa.string(), "shape": pa.string()})
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
)


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``: 0-based ``(kind, start, length)`` character spans in the new text.

    Names, street, e-mail and IP addresses, and phone, card, bank account and social security numbers are
    replaced with values of the same type, script, format and gender. Across ``documents``, all mentions of
    an entity map to the same surrogate regardless of separators or case, and distinct entities map to
    distinct surrogates. Given names are permuted among themselves; no other surrogate matches a real value
    in the corpus. The result is deterministic for a given key and corpus.

    Null text stays null and, like any text without PII, has no surrogates. Texts are not truncated, and
    the row count is preserved. Raises ``RuntimeError`` if a format has no unused value left.
    """
    if not key:
        raise ValueError("The key must not be empty")
    generator = SurrogateGenerator(key)

    def extract_entities(texts: pa.Array) -> pa.Array:
        entities_by_text: list[list] = [[]] * len(texts)
        for index, text, mentions in find_mentions(texts):
            entities = {
                (kind, normalise_mention(kind, text[start:end]))
                for start, end, kind in mentions
                if kind != "given_name"
            }
            entities_by_text[index] = [
                (generator.digest(*entity), entity[0], get_format_mask(*entity))
                for entity in entities
            ]
        return pa.array(entities_by_text, _ENTITIES_TYPE)

    @F.arrow_udf(
        "text string, surrogates array<struct<kind: string, start: int, length: int>>"
    )
    def rewrite_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, retries in batches:
            for chunk in slice_by_bytes(texts):
                results = [(None, [])] * len(texts[chunk])
                for index, text, mentions in find_mentions(texts[chunk]):
                    attempts = {
                        row["digest"]: row["attempt"]
                        for row in retries[chunk][index].as_py() or ()
                    }
                    results[index] = _replace_mentions(
                        text, mentions, generator, attempts
                    )
                yield pa.array(
                    results, pa.struct({"text": pa.string(), "surrogates": _SPANS_TYPE})
                )

    text_hash = F.xxhash64("text").alias("text_hash")
    entities_col = apply_text_udf(
        documents.sparkSession,
        extract_entities,
        "array<struct<digest: binary, kind: string, shape: string>>",
    )
    text_entities = write_through(
        documents.select(text_hash, F.inline_outer(entities_col)).dropna(
            subset="digest"
        )
    )
    retried_entities = _resolve_collisions(
        write_through(text_entities.drop("text_hash").distinct()), generator
    )

    text_retries = write_through(
        lookup(
            text_entities.select("text_hash", "digest"),
            retried_entities,
            "digest",
            "inner",
        ).distinct()
    )
    retries_by_text = text_retries.groupBy("text_hash").agg(
        F.collect_list(F.struct("digest", "attempt")).alias("retries")
    )
    rows = documents.select(text_hash, F.struct("*").alias("row"))
    rows = lookup(
        rows, broadcast_if_small(retries_by_text, counting=text_retries), "text_hash"
    )
    rows = rows.select(
        "row", rewrite_texts(to_valid_utf8("row.text"), "retries").alias("new")
    )
    row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    return rows.select(
        row.withField("surrogates", F.col("new.surrogates")).alias("row")
    ).select("row.*")


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator
) -> DataFrame:
    """Return a collision-free ``(digest, attempt)`` for each entity whose first attempt collides."""

    @F.arrow_udf("binary")
    def hash_surrogates(
        kinds: pa.Array, masks: pa.Array, digests: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        candidates = zip(
            *(column.to_pylist() for column in (kinds, masks, digests, attempts))
        )
        return pa.array(
            [generator.digest(row[0], generator.make(*row)) for row in candidates],
            pa.binary(),
        )

    reserved, pending, round_results, attempts = (
        entities.select(F.col("digest").alias("claim")),
        entities,
        [],
        range(1),
    )
    while not round_results or not pending.isEmpty():
        if attempts.start >= _MAX_ATTEMPTS:
            raise RuntimeError(
                f"No unused surrogate is left for some entities of the kind {pending.first().kind}"
            )
        candidates = pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
        candidates = candidates.select(
            "digest",
            "attempt",
            hash_surrogates("kind", "shape", "digest", "attempt").alias("claim"),
        )
        # Reserved values have a null attempt, which sorts first and so takes precedence over every candidate.
        claims = candidates.unionByName(reserved, allowMissingColumns=True)
        accepted = claims.groupBy("claim").agg(
            F.min(F.struct("attempt", "digest")).alias("winner")
        )
        accepted = accepted.select("claim", "winner.*").dropna()
        earliest_attempt_aggs = [
            F.min("attempt").alias("attempt"),
            F.min_by("claim", "attempt").alias("claim"),
        ]
        round_results.append(
            resolved := write_through(
                accepted.groupBy("digest").agg(*earliest_attempt_aggs)
            )
        )
        reserved = reserved.union(resolved.select("claim"))
        pending = write_through(pending.join(resolved, "digest", "left_anti"))
        attempts = range(attempts.stop, 2 * (attempts.stop + ATTEMPTS_PER_FORMAT))
    return (
        reduce(DataFrame.union, round_results)
        .filter("attempt > 0")
        .select("digest", "attempt")
    )


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    generator: SurrogateGenerator,
    attempts: dict[bytes, int],
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, offset_shift = [], [], 0, 0
    for start, end, kind in mentions:
        mention = text[start:end]
        if kind == "given_name":
            replacement = generator.given_name(mention)
        else:
            digest = generator.digest(
                kind, normalised := normalise_mention(kind, mention)
            )
            surrogate = generator.make(
                kind, get_format_mask(kind, normalised), digest, attempts.get(digest, 0)
            )
            replacement = apply_mention_format(kind, mention, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + offset_shift, len(replacement)))
        cursor = end
        offset_shift = offset_shift + len(replacement) - len(mention)
    return "".join(parts) + text[cursor:], spans
