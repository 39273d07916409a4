"""Find candidates in oversized LSH roots by exact prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of each set's
suffix from their first common shingle. Near-duplicates must therefore share a shingle in both prefixes, no
matter how many other documents resemble them. Boilerplate common to a whole group sorts last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.dedup.forest import REGION_SIZE, filter_pairs_by_signature
from starmart.llm.dedup.minhash import SimilarityConfig
from starmart.llm.tasks import apply_text_udf
from starmart.operators.joins import broadcast_if_small, lookup
from starmart.scratch import write_through


def find_prefix_candidate_edges(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return unverified edges ``(node, peer)`` that connect any two near-duplicates in ``sketches``."""
    texts = texts.join(
        broadcast_if_small(sketches.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    prefixes = write_through(_extract_prefix_shingles(texts, config))

    # The smaller set in a pair must allow a match of at least its own size, so only those sets define the bounds.
    smaller_set_filter = "FILTER (WHERE size <= largest_partner)"
    bounds = prefixes.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.expr(f"min(doc_id) {smaller_set_filter} AS hub"),
        F.expr(f"min(size) {smaller_set_filter} AS smallest"),
        F.expr(f"max(largest_partner) {smaller_set_filter} AS largest"),
    )
    postings = lookup(prefixes, bounds.filter("holders > 1"), "shingle", "inner")
    postings = postings.filter("size <= largest AND smallest <= largest_partner")
    postings = write_through(
        postings.selectExpr("shingle", "holders", "doc_id AS node", "hub")
    )

    # Self-join on rare shingles and filter by signature, so chance overlaps don't cluster unrelated documents.
    # Documents that share a frequent shingle form one cluster, where tiled verification covers every pair.
    is_rare = F.col("holders") <= REGION_SIZE
    rare = postings.filter(is_rare).select("shingle", "node")
    pairs = (
        rare.join(rare.toDF("shingle", "peer"), "shingle")
        .filter("node > peer")
        .select("node", "peer")
        .distinct()
    )
    star_edges = (
        postings.filter(~is_rare)
        .selectExpr("node", "hub AS peer")
        .filter("node <> peer")
        .distinct()
    )
    return filter_pairs_by_signature(pairs, sketches, config).union(star_edges)


def _extract_prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``shingle`` that could be the first a text shares with a match, and that match's maximum size."""
    shingles = apply_text_udf(texts.sparkSession, config.shingle_lists, "array<long>")
    shingle_sets = texts.select(
        "doc_id", F.xxhash64("text").alias("variant"), shingles.alias("shingles")
    )
    shingle_sets = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    doc_shingles = shingle_sets.select(
        "doc_id", "variant", "size", F.explode_outer("shingles").alias("shingle")
    )
    shared = lookup(
        doc_shingles,
        doc_shingles.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )

    numerator, denominator = config.ratio
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = shared.withColumn(
        "remaining", F.row_number().over(frequency_window).cast("long")
    )
    max_match_size = f"remaining * {numerator + denominator} DIV {numerator} - size AS largest_partner"
    in_prefix = f"remaining * {denominator} >= {numerator} * size"
    return ranked.filter(in_prefix).selectExpr(
        "doc_id", "shingle", "size", max_match_size
    )
