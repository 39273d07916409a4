"""Customer accounts that probably belong to one person, despite misspelt or shortened names.

Names are never compared in pairs. Each is expanded into the few forms it could be confused with,
and persons who meet in a form are linked.
"""

import unicodedata
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graphs import connected_components, build_shared_key_edges
from starmart.operators.grouping import union_all
from starmart.operators.joins import lookup
from starmart.scratch import write_through
from starmart.session import run_concurrently
from starmart.sources.erp import Erp

NAME_PARTS = ("first", "middle", "last")
MISSPELT_PARTS = ("first", "last")

# Below these lengths, a single edit usually gives a different name and a prefix matches too many names.
MIN_MISSPELT_LENGTH = 5
MIN_PREFIX_LENGTH = 3

# A match is merged only if the expected number of false matches is below this threshold. Assuming one
# person in twenty is duplicated, such a match is more likely true than false.
MAX_EXPECTED_FALSE_MATCHES = 0.05

# Maps accented Latin letters to their unaccented base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalise_name(name_col: str) -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters. Null becomes an empty string."""
    unaccented = F.translate(
        F.lower(name_col), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.coalesce(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), F.lit(""))


def deletion_variants(name_col: str) -> Column:
    """Return the distinct single-character deletions of a name, or an empty array if it is too short.

    Names that differ by one insertion, deletion, substitution or adjacent transposition become equal
    after deleting at most one character from each.
    """
    variants = F.transform(
        F.sequence(F.lit(1), F.length(name_col)),
        lambda pos: F.overlay(name_col, F.lit(""), pos, F.lit(1)),
    )
    return F.when(
        F.length(name_col) >= MIN_MISSPELT_LENGTH, F.array_distinct(variants)
    ).otherwise(F.array())


def with_expected_false_matches(persons: DataFrame) -> DataFrame:
    """Add the expected number of false matches on the exact name (``namesakes``) and within one edit (``lookalikes``).

    A name's probability is the product of its parts' relative frequencies, excluding the two persons
    being compared. The larger the population, the rarer a name must be for a match to be significant.
    """
    population = max(persons.count(), 1)
    with_frequencies = persons
    for part in (*NAME_PARTS, "home"):
        counts = persons.groupBy(part).agg(F.count("*").alias("same"))
        if part in MISSPELT_PARTS:
            counts = _with_similar_name_counts(counts, part)
        frequency_exprs = [
            f"greatest({count_col} - 2, 0) / {population} AS {count_col}_{part}"
            for count_col in counts.columns[1:]
        ]
        with_frequencies = lookup(
            with_frequencies, counts.selectExpr(part, *frequency_exprs), part
        )
    return with_frequencies.selectExpr(
        *persons.columns,
        "same_home",
        f"{population} * same_first * same_middle * same_last AS namesakes",
        f"{population} * same_middle * (similar_first * same_last + same_first * similar_last) AS lookalikes",
    )


def find_misspelling_edges(persons: DataFrame) -> DataFrame:
    """Return edges between persons whose names are equal or differ by one edit in the first or last name."""

    def build_match_keys(variants: DataFrame, false_matches_col: str) -> DataFrame:
        significant_globally, significant_in_territory = _match_significance_flags(
            false_matches_col
        )
        scopes = F.array(
            F.when(significant_globally, "anywhere"),
            F.when(significant_in_territory, F.col("home").cast("string")),
        )
        scoped = variants.withColumn("area", F.explode(scopes)).dropna(subset=["area"])
        return scoped.select(
            "person_id", F.xxhash64(_build_name_key(), "area").alias("meeting")
        )

    variant_keys = [
        build_match_keys(
            persons.withColumn(part, F.explode(deletion_variants(part))), "lookalikes"
        )
        for part in MISSPELT_PARTS
    ]
    # Each person has dozens of variants, so store them as hashes. Materialising also gives Spark their actual size.
    match_keys = write_through(
        union_all([build_match_keys(persons, "namesakes"), *variant_keys])
    )
    return build_shared_key_edges(match_keys, "person_id", ["meeting"])


def find_abbreviation_edges(persons: DataFrame) -> DataFrame:
    """Return edges from abbreviated names to full names, where the expansion is unambiguous.

    The first name may be abbreviated to a prefix and the middle name to its initial. A bare first initial
    or a missing middle name is weaker evidence, so both persons must then also share a home territory.
    """
    first_prefixes = F.transform(
        F.sequence(F.lit(1), F.length("first")), lambda length: F.left("first", length)
    )
    middle_variants = F.array_distinct(
        F.array("middle", F.left("middle", F.lit(1)), F.lit(""))
    )
    is_initial = F.length("short_first") < F.least(
        F.length("first"), F.lit(MIN_PREFIX_LENGTH)
    )
    is_weak_match = is_initial | F.expr("short_middle = '' AND middle <> ''")
    abbreviations = (
        persons.groupBy(*NAME_PARTS)
        .agg(F.min("person_id").alias("peer"), F.collect_set("home").alias("homes"))
        .withColumn("short_first", F.explode(first_prefixes))
        .withColumn("short_middle", F.explode(middle_variants))
        .select(
            _build_name_key(
                first=F.col("short_first"), middle=F.col("short_middle")
            ).alias("form"),
            _build_name_key().alias("full_form"),
            F.struct("peer", "homes", is_weak_match.alias("says_little")).alias(
                "target"
            ),
        )
        .filter("form <> full_form")
    )
    keyed_persons = persons.withColumn("form", _build_name_key())
    observed = write_through(
        lookup(
            abbreviations, keyed_persons.select("form").distinct(), "form", "left_semi"
        )
    )
    # "Ann M. Lee" doesn't make "Ann Lee" ambiguous if both are short for "Ann Marie Lee".
    full_expansions = lookup(
        observed,
        observed.selectExpr("form AS full_form").distinct(),
        "full_form",
        "left_anti",
    )
    expansion_counts = full_expansions.groupBy("form").agg(
        F.count("*").alias("readings"), F.any_value("target").alias("target")
    )
    significant_globally, significant_in_territory = _match_significance_flags(
        "namesakes"
    )
    is_territory_match = significant_in_territory & F.array_contains(
        "target.homes", F.col("home")
    )
    return (
        lookup(keyed_persons, expansion_counts.filter("readings = 1"), "form", "inner")
        .filter(
            is_territory_match | (significant_globally & ~F.col("target.says_little"))
        )
        .selectExpr("person_id AS node", "target.peer")
    )


def customer_fuzzy_matching(spark: SparkSession, source: str) -> DataFrame:
    """Map each account to the ``master_customer_id`` that represents its person in the dimension.

    The master is the account with the most orders, with ties broken by lowest id. ``account_count`` and
    ``person_count`` give the cluster size. Accounts without a person are never merged.

    Only matches unlikely to occur by chance are merged, but every match is reported.
    ``candidate_group_id`` is the lowest id among all accounts with matching names, regardless of name
    frequency or table size. If that group is larger than the merged cluster, ``is_ambiguous`` flags it
    for review. ``expected_strangers`` is the expected number of false matches.
    """
    erp = Erp.at(spark, source)
    order_stats = (
        erp.headers.groupBy("customer_id", "territory_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("orders"),
            _most_frequent_territory("count", "territory_id"),
        )
    )
    names = erp.persons.select(
        "person_id",
        *[normalise_name(f"{part}_name").alias(part) for part in NAME_PARTS],
    )
    accounts = write_through(
        lookup(
            erp.customers.join(order_stats, "customer_id", "left"), names, "person_id"
        ).fillna({"orders": 0})
    )
    named_persons = (
        accounts.filter("first <> '' AND last <> ''")
        .groupBy("person_id", *NAME_PARTS)
        .agg(_most_frequent_territory("orders", "home"))
    )
    persons = write_through(with_expected_false_matches(write_through(named_persons)))
    unthresholded = persons.withColumns({"namesakes": F.lit(0), "lookalikes": F.lit(0)})
    merged_clusters, candidate_clusters = run_concurrently(
        spark,
        [partial(_cluster_persons, persons), partial(_cluster_persons, unthresholded)],
    )

    clustered = lookup(
        accounts,
        persons.selectExpr("person_id", "lookalikes AS expected_strangers"),
        "person_id",
    )
    for cluster_col, clusters in {
        "merged": merged_clusters,
        "matched": candidate_clusters,
    }.items():
        clustered = lookup(
            clustered, clusters.toDF("person_id", cluster_col), "person_id"
        )
        clustered = clustered.withColumn(
            cluster_col,
            F.when(F.isnotnull("first"), F.coalesce(cluster_col, "person_id")),
        )
    clustered = write_through(clustered)
    person_accounts = clustered.dropna(subset=["merged"])
    masters = person_accounts.groupBy("merged").agg(
        F.min_by("customer_id", F.struct(-F.col("orders"), "customer_id")).alias(
            "master"
        ),
        F.count("*").alias("accounts"),
        F.count_distinct("person_id").alias("persons"),
    )
    candidates = person_accounts.groupBy("matched").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("matches")
    )
    return lookup(
        lookup(clustered, masters, "merged"), candidates, "matched"
    ).selectExpr(
        "customer_id",
        "coalesce(master, customer_id) AS master_customer_id",
        "coalesce(accounts, 1) AS account_count",
        "coalesce(persons, 0) AS person_count",
        "coalesce(lowest, customer_id) AS candidate_group_id",
        "coalesce(matches > accounts, false) AS is_ambiguous",
        "expected_strangers",
    )


def _cluster_persons(persons: DataFrame) -> DataFrame:
    return connected_components(
        find_misspelling_edges(persons).unionByName(find_abbreviation_edges(persons))
    )


def _with_similar_name_counts(counts: DataFrame, part: str) -> DataFrame:
    """Add ``similar``, the number of persons with a similar name, including the exact matches in ``same``."""
    variants = counts.withColumn(
        "form", F.explode(F.array_append(deletion_variants(part), F.col(part)))
    )
    # Spark's size estimate ignores the explode, so without the hint it could broadcast far too much data.
    variant_counts = (
        variants.groupBy("form").agg(F.sum("same").alias("crowd")).hint("merge")
    )
    return (
        lookup(variants, variant_counts, "form")
        .groupBy(part, "same")
        .agg(F.expr("same + sum(crowd - same) AS similar"))
    )


def _match_significance_flags(false_matches_col: str) -> tuple[Column, Column]:
    """Return flags for whether expected false matches are below the threshold globally and in the home territory."""
    expected = F.col(false_matches_col)
    return expected < MAX_EXPECTED_FALSE_MATCHES, F.isnotnull("home") & (
        expected * F.col("same_home") < MAX_EXPECTED_FALSE_MATCHES
    )


def _build_name_key(**overrides: Column) -> Column:
    """Concatenate the name parts into one key, replacing any parts given in ``overrides``."""
    return F.concat_ws(" ", *[overrides.get(part, part) for part in NAME_PARTS])


def _most_frequent_territory(order_count_col: str, territory_col: str) -> Column:
    """Return an aggregate expression for the non-null territory with the most orders."""
    return F.max_by(
        territory_col,
        F.struct(F.isnotnull(territory_col), order_count_col, territory_col),
    ).alias("home")
