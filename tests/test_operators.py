"""Tests for the generic operators against brute-force implementations, on small inputs that include edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from starmart.operators import (
    baskets,
    constraints,
    graphs,
    grouping,
    joins,
    ordering,
    periods,
    sampling,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def generator():
    return random.Random(0)


@pytest.fixture
def keys(spark):
    return lambda *values: spark.createDataFrame(
        [(value,) for value in values], "key string"
    )


class TestJoins:
    def test_anti_join_matches_nulls_only_on_null_safe_keys(self, keys):
        incoming_df = keys("a ", "b", "b", None)
        existing_df = keys("A", None)
        assert collect_sorted_rows(
            joins.anti_join(incoming_df, existing_df, ["key"])
        ) == [(None,), ("b",), ("b",)]
        assert collect_sorted_rows(
            joins.anti_join(incoming_df, existing_df, ["key"], null_safe=["key"])
        ) == [("b",), ("b",)]

    def test_not_in_keeps_nulls_only_when_right_side_is_empty(self, keys):
        incoming_df = keys("a", "b", None)
        assert collect_sorted_rows(
            joins.filter_not_in(incoming_df, keys("A"), "key")
        ) == [("b",)]
        assert collect_sorted_rows(
            joins.filter_not_in(incoming_df, keys(), "key")
        ) == collect_sorted_rows(incoming_df)


class TestConstraints:
    def test_reject_reason_is_first_violated_rule(self, keys):
        checked_df = constraints.reject_where(
            keys("a", "b", "c", None), {"first": F.col("key") == "a"}
        )
        checked_df = constraints.reject_where(
            checked_df, {"second": F.col("key") < "c"}
        )
        assert collect_sorted_rows(checked_df) == [
            (None, None),
            ("a", "first"),
            ("b", "second"),
            ("c", None),
        ]

    def test_all_rows_with_duplicate_key_are_rejected(self, keys):
        checked_df = constraints.reject_duplicate_keys(keys("ab", "AB ", "áb"), ["key"])
        assert collect_sorted_rows(constraints.accepted_rows(checked_df)) == [("áb",)]

    def test_deduplication_keeps_valid_row_with_smallest_precedence_value(self, spark):
        df = spark.createDataFrame(
            [(1, "ab"), (2, "AB"), (3, "ab ")], "id int, key string"
        )
        flagged_df = constraints.reject_where(df, {"bad": F.col("id") == 1})
        checked_df = constraints.reject_duplicate_keys(
            flagged_df, ["key"], precedence="id"
        )
        assert collect_sorted_rows(
            checked_df, "id", constraints.REJECT_REASON_COLUMN
        ) == [(1, "bad"), (2, None), (3, "repeated:key")]

    def test_foreign_keys_resolve_to_parent_key_spelling(self, keys):
        resolved_df = constraints.resolve_reference(
            keys("ab ", "cd", None), "key", keys("AB"), "key"
        )
        assert collect_sorted_rows(resolved_df) == [
            (None, False),
            ("AB", True),
            ("cd", False),
        ]


class TestGrouping:
    def test_distinct_rows_deduplicates_case_variants_and_nulls(self, keys):
        assert collect_sorted_rows(
            grouping.distinct_rows(keys("ab", "AB", "áb", None, None))
        ) == [(None,), ("AB",), ("áb",)]

    def test_top_row_per_key_returns_entire_row_including_nulls(self, spark):
        rows = [(1, None, "unranked"), (1, 1, "old"), (1, 2, None), (2, None, "alone")]
        df = spark.createDataFrame(rows, "key int, rank int, value string")
        assert (
            collect_sorted_rows(grouping.top_row_per_key(df, ["key"], ["rank"]))
            == rows[2:]
        )

    def test_histogram_quantiles_are_exact(self, spark, generator):
        groups = {
            size: sorted(generator.randint(-5, 5) for _ in range(size))
            for size in (1, 2, 10, 57)
        }
        counts = Counter(
            (key, value) for key, values in groups.items() for value in (*values, None)
        )
        histogram_df = spark.createDataFrame(
            [(*key_value, n) for key_value, n in counts.items()],
            "k int, v int, frequency int",
        )
        result_df = grouping.histogram_quantiles(
            histogram_df, ["k"], "v", {"median": 50, "p90": 90}
        )
        assert collect_sorted_rows(result_df) == [
            (n, values[(n - 1) // 2], values[(9 * n - 1) // 10])
            for n, values in groups.items()
        ]


class TestOrdering:
    @pytest.fixture(autouse=True)
    def many_blocks(self, configure):
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    @pytest.mark.parametrize("partitions", [1, 7])
    def test_global_row_number_is_independent_of_partitioning(
        self, spark, generator, partitions
    ):
        values = [
            None,
            None,
            *[3] * 100,
            *(generator.randint(-50, 50) for _ in range(200)),
        ]
        df = spark.createDataFrame(
            [(value,) for value in values], "value int"
        ).repartition(partitions)
        numbered_df = ordering.with_global_row_number(df, "number", ["value"], after=10)
        assert collect_sorted_rows(numbered_df, "number", "value") == list(
            enumerate([None, None, *sorted(values[2:])], start=11)
        )

    def test_running_totals_lag_and_lead_cross_block_boundaries(self, spark, generator):
        amounts_by_key = {
            key: [generator.randint(-9, 9) for _ in range(size)]
            for key, size in ((None, 3), (1, 150), (2, 1))
        }
        rows = [
            (key, step, amount)
            for key, amounts in amounts_by_key.items()
            for step, amount in enumerate(amounts)
        ]
        blocks_df = ordering.assign_range_blocks(
            spark.createDataFrame(rows, "key int, step int, amount int"),
            ["key", "step"],
        )
        assert (
            blocks_df.filter("key = 1").select(ordering.BLOCK_COL).distinct().count()
            > 2
        )

        result_df = ordering.with_running_totals(
            blocks_df, ["key"], ["step"], {"total": "amount"}
        )
        result_df = ordering.with_lag(
            result_df, "previous", F.col("amount"), ["key"], "step"
        )
        result_df = ordering.with_lead(
            result_df, "next", F.col("amount"), ["key"], "step"
        )
        expected = [
            (key, step, *values)
            for key, amounts in amounts_by_key.items()
            for step, values in enumerate(
                zip(accumulate(amounts), [None, *amounts], [*amounts[1:], None])
            )
        ]
        assert (
            collect_sorted_rows(result_df, "key", "step", "total", "previous", "next")
            == expected
        )


class TestPeriods:
    @pytest.fixture
    def spans(self, generator):
        starts = [
            (generator.choice([1, 1, 2]), generator.randint(-20, 120))
            for _ in range(60)
        ]
        return [
            (key, start, start + generator.choice([-2, 0, 0, 1, 3, 9]))
            for key, start in starts
        ]

    def test_merges_overlapping_and_adjacent_periods(self, spark, spans):
        covered = sorted(
            {(key, step) for key, start, end in spans for step in range(start, end + 1)}
        )
        starts = [
            (key, step) for key, step in covered if (key, step - 1) not in covered
        ]
        ends = [step for key, step in covered if (key, step + 1) not in covered]
        merged_df = periods.merge_periods(
            spark.createDataFrame(spans * 2, "k int, s int, e int"), ["k"], "s", "e"
        )
        assert collect_sorted_rows(merged_df, "k", "s", "e") == [
            (*key_and_start, end) for key_and_start, end in zip(starts, ends)
        ]

    def test_overlapping_pairs(self, spark, spans):
        valid_spans = sorted({span for span in spans if span[1] <= span[2]})
        date_spans = [
            (key, *(date(2012, 12, 31) + timedelta(100 * step) for step in steps))
            for key, *steps in valid_spans
        ]
        pairs_df = periods.find_overlapping_pairs(
            spark.createDataFrame(date_spans, "k int, s date, e date"), "k", "s", "e"
        )
        expected = [
            (*a, *b[1:])
            for a, b in combinations(date_spans, 2)
            if a[0] == b[0] and b[1] <= a[2]
        ]
        assert_same_rows(
            pairs_df.select("k", "first.*", "second.*").collect(), expected
        )

    def test_accumulate_deltas_forward_fills_between_changes(self, spark):
        deltas_df = spark.createDataFrame(
            [(1, 2), (1, 1), (3, -3), (4, 1), (9, 5)], "step int, level int"
        )
        totals_df = periods.accumulate_deltas(
            deltas_df, [], "step", ["level"], F.lit(5)
        )
        assert collect_sorted_rows(totals_df) == [
            (1, 3, 3),
            (2, 3, 0),
            (3, 0, -3),
            (4, 1, 1),
            (5, 1, 0),
        ]

    def test_as_of_join_distinguishes_null_state_from_no_match(self, spark):
        df = spark.createDataFrame(
            [(1, 1), (1, 2), (1, 3), (1, 5), (2, 5)], "key int, step int"
        )
        states_df = spark.createDataFrame(
            [(1, 2, "on"), (1, 4, None), (3, 1, "on")], "key int, step int, flag string"
        )
        result_df = periods.as_of_join(
            df, states_df, "key", "step", "state"
        ).selectExpr("key", "step", "to_json(state)")
        on_json = '{"flag":"on"}'
        assert collect_sorted_rows(result_df) == [
            (1, 1, None),
            (1, 2, on_json),
            (1, 3, on_json),
            (1, 5, "{}"),
            (2, 5, None),
        ]

    @pytest.mark.parametrize("states_per_task", [10, 1000])
    def test_builds_scd2_versions_from_long_history(
        self, spark, generator, configure, states_per_task
    ):
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        names = [generator.choice(["a", "A ", "a", "b", None]) for _ in range(200)]
        states = [(1, time, name) for time, name in enumerate(names)]
        version_starts = [
            next(run)
            for _, run in groupby(
                states, lambda state: state[2] and state[2].lower().rstrip()
            )
        ]
        end_times = [time for _, time, _ in version_starts[1:]] + [None]
        expected = [
            (1, n, name, time, end)
            for n, ((_, time, name), end) in enumerate(
                zip(version_starts, end_times), start=1
            )
        ]
        df = spark.createDataFrame(
            [*states, (2, 7, None)], "key int, time int, name string"
        )
        result_df = periods.build_scd2_versions(
            df, "key", "time", ["name"], states_per_task
        )
        assert collect_sorted_rows(result_df) == [*expected, (2, 1, None, 7, None)]


class TestSampling:
    @pytest.fixture
    def rows(self, spark):
        return spark.range(5000).selectExpr(
            "id", "CASE WHEN id < 3 THEN 1 WHEN id < 1003 THEN 2 END AS stratum"
        )

    def test_sample_is_proportional_with_at_least_one_row_per_stratum(self, rows):
        sample_df = sampling.stratified_sample(rows, ["stratum"], "id", 0.1)
        summary_df = sample_df.groupBy("stratum").agg(
            F.count_distinct("id"), F.sum("weight")
        )
        assert_same_rows(
            summary_df.collect(), [(None, 400, 3997.0), (1, 1, 3.0), (2, 100, 1000.0)]
        )

    def test_sample_depends_on_seed_but_not_partitioning(self, rows):
        def sample_ids(df, seed):
            return [
                row_id
                for (row_id,) in collect_sorted_rows(
                    sampling.stratified_sample(df, ["stratum"], "id", 0.1, seed), "id"
                )
            ]

        ids = sample_ids(rows, seed=1)
        assert (
            ids == sample_ids(rows.repartition(5), seed=1) != sample_ids(rows, seed=2)
        )
        assert all(
            70 < count < 130
            for count in Counter(row_id // 1000 for row_id in ids).values()
        )


class TestBaskets:
    @pytest.fixture
    def contents(self, generator):
        sizes = [1, 2, 3, 3, 4, 5] * 15 + [20, 25, 30, 38, 40]
        return [
            sorted({-1, *generator.sample(range(40 if size > 3 else 8), size)})
            for size in sizes
        ]

    @pytest.fixture
    def members(self, spark, contents):
        rows = [
            (basket, item) for basket, items in enumerate(contents) for item in items
        ]
        return spark.createDataFrame(rows, "basket bigint, item bigint")

    @pytest.mark.parametrize(
        ("min_baskets", "chunk_size"), [(3, 256), (3, 30), (1, 4), (3, 4), (5, 2)]
    )
    def test_frequent_pairs_are_exact_for_any_chunk_size(
        self, members, contents, min_baskets, chunk_size
    ):
        counts = Counter(pair for items in contents for pair in combinations(items, 2))
        expected = sorted(
            (*pair, count) for pair, count in counts.items() if count >= min_baskets
        )
        assert (
            collect_sorted_rows(
                baskets.find_frequent_pairs(members, min_baskets, chunk_size)
            )
            == expected
        )

    def test_frequent_itemsets_are_exact(self, members, contents):
        counts = Counter(
            itemset
            for items in contents
            for size in (2, 3, 4)
            for itemset in combinations(items, size)
        )
        expected = sorted(
            (list(itemset), count) for itemset, count in counts.items() if count >= 6
        )
        assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
        assert (
            collect_sorted_rows(baskets.find_frequent_itemsets(members, 6, max_size=4))
            == expected
        )


class TestGraphs:
    def test_connected_components_of_chains_stars_and_cycles(self, spark, generator):
        chain = generator.sample(range(200), 200)
        edges = [
            *pairwise(chain),
            *((350, node) for node in range(300, 400)),
            (-1, -2),
            (-2, -1),
            (500, 500),
        ]
        result_df = graphs.connected_components(
            spark.createDataFrame(edges, "node bigint, peer bigint")
        )
        assert dict(result_df.collect()) == {-1: -2} | dict.fromkeys(
            range(1, 200), 0
        ) | dict.fromkeys(range(301, 400), 300)

    def test_shared_key_edges_form_star_instead_of_clique(self, spark):
        nodes_df = spark.range(100).selectExpr("id", "least(id, 1) AS key")
        assert collect_sorted_rows(
            graphs.build_shared_key_edges(nodes_df, "id", ["key"])
        ) == [(n, 1) for n in range(2, 100)]

    @pytest.mark.parametrize("edges_per_shard", [4, 1000])
    def test_page_rank(self, spark, generator, edges_per_shard):
        edges = {(0, node) for node in range(1, 25)} | set(
            generator.sample(list(combinations(range(30), 2)), 40)
        )
        neighbours = defaultdict(list)
        for src, dst in edges:
            neighbours[src].append(dst)
            neighbours[dst].append(src)
        scores = dict.fromkeys(neighbours, 1 / len(neighbours))
        for _ in range(7):
            contributions = {
                node: score / len(neighbours[node]) for node, score in scores.items()
            }
            scores = {
                node: 0.15 / len(scores)
                + 0.85 * sum(map(contributions.get, neighbours[node]))
                for node in scores
            }
        edges_df = spark.createDataFrame(sorted(edges), "node bigint, peer bigint")
        result_df = graphs.page_rank(edges_df, steps=7, edges_per_shard=edges_per_shard)
        assert_same_rows(
            result_df.collect(),
            [(node, len(neighbours[node]), score) for node, score in scores.items()],
        )
