import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from noticemart import Period
from noticemart.operators import graphs, joins, merge, ranking, reshape, spines, windows
from tests.tables import make_df, collect_sorted_rows


class TestLeagueTables:
    def test_top_k_excludes_reserved_names_and_breaks_ties_by_name(self, spark):
        entries_df = make_df(
            spark,
            "g int, name string, n int",
            (1, "A", 5),
            (1, "C", 3),
            (1, "B", 3),
            (1, "unknown", 9),
            (2, "A", 5),
        )
        ranked_df = ranking.top_k_with_totals(
            entries_df, ["g"], ["name"], ["n"], 2, F.col("name") == "unknown"
        )
        assert collect_sorted_rows(ranked_df) == [
            *((1, 1, "A", 5), (1, 2, "B", 3), (1, 3, "Other", 12), (1, 4, "Total", 20)),
            *((2, 1, "A", 5), (2, 3, "Other", 0), (2, 4, "Total", 5)),
        ]

    def test_sharded_top_k_matches_full_sort(self, spark):
        counts = {
            f"e{index}": random.Random(index).randrange(50) for index in range(5000)
        }
        entries_df = make_df(
            spark,
            "g int, name string, n bigint",
            *((1, name, count) for name, count in counts.items()),
        )
        top_names = sorted(counts, key=lambda name: (-counts[name], name))[:10]
        total = sum(counts.values())
        assert collect_sorted_rows(
            ranking.top_k_with_totals(entries_df, ["g"], ["name"], ["n"], 10),
            "place",
            "name",
            "n",
        ) == [
            *(
                (rank, name, counts[name])
                for rank, name in enumerate(top_names, start=1)
            ),
            (11, "Other", total - sum(counts[name] for name in top_names)),
            (12, "Total", total),
        ]

    def test_reconcile_totals_applies_difference_to_other_row(self, spark):
        entries_df = make_df(
            spark, "g int, name string, n int", (1, "A", 5), (1, "B", 1), (2, "A", 2)
        )
        ranked_df = ranking.top_k_with_totals(entries_df, ["g"], ["name"], ["n"], 1)
        reconciled_df = ranking.reconcile_totals(
            ranked_df, make_df(spark, "g int, n int", (1, 4)), ["g"], ["n"], 1
        )
        assert collect_sorted_rows(reconciled_df, "g", "place", "n") == [
            (1, 1, 5),
            (1, 2, -1),
            (1, 3, 4),
            (2, 1, 2),
            (2, 2, 0),
            (2, 3, 2),
        ]

    def test_distinct_counts_are_recomputed_for_totals(self, spark):
        df = make_df(
            spark,
            "g int, host string, h string, n int",
            (1, "A", "x", 1),
            (1, "A", "y", 1),
            (1, "B", "x", 1),
            (2, "A", None, 1),
        )
        assert collect_sorted_rows(
            ranking.top_k_distinct_with_totals(
                df, ["g"], "host", "h", "hashes", ["n"], 1
            )
        ) == [
            *((1, 1, "A", 2, 2), (1, 2, "Other", 1, 0), (1, 3, "Total", 2, 0)),
            *((2, 1, "A", 0, 1), (2, 3, "Total", 0, 0)),
        ]

    def test_all_entries_with_totals_retains_entries_outside_top_k(self, spark):
        entries_df = make_df(
            spark, "g int, name string, n int", (1, "A", 5), (1, "B", 3)
        )
        result_df = ranking.all_entries_with_totals(entries_df, ["g"], "name", ["n"], 1)
        assert collect_sorted_rows(result_df, "name", "n") == [
            ("A", 5),
            ("B", 3),
            ("Other", 3),
            ("Total", 8),
        ]


def test_with_row_number_matches_window_function_across_partitions(spark, configure):
    df = spark.range(3000).select(
        F.nullif(F.least(F.col("id") % 7, F.lit(2)), F.lit(0)).alias("g"),
        F.xxhash64("id").alias("x"),
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.with_row_number(df, ["g"], ["x"], "n")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.withColumn("n", F.expr("row_number() OVER (PARTITION BY g ORDER BY x)"))
    )


class TestMerging:
    def test_upsert_overwrites_only_columns_present_in_source(self, spark):
        target_df = make_df(spark, "k int, a int, b int", (1, 10, 11), (2, 20, None))
        source_df = make_df(spark, "k int, a int, c int", (2, None, 5), (3, 30, 6))
        merged_df = merge.upsert(target_df, source_df, ["k"], {"b": 0})
        assert collect_sorted_rows(merged_df) == [
            (1, 10, 11, None),
            (2, None, None, 5),
            (3, 30, 0, 6),
        ]
        assert collect_sorted_rows(
            merge.upsert(merged_df, source_df, ["k"])
        ) == collect_sorted_rows(merged_df)

    def test_update_never_inserts(self, spark):
        target_df = make_df(
            spark, "k int, a string", (1, "old"), (1, "old"), (2, "old"), (None, "old")
        )
        updated_df = merge.update_from(
            target_df, make_df(spark, "k int, a string", (1, None), (3, "new")), ["k"]
        )
        assert collect_sorted_rows(updated_df) == [
            (None, "old"),
            (1, None),
            (1, None),
            (2, "old"),
        ]

    @pytest.mark.parametrize("operator", [merge.upsert, merge.update_from])
    def test_rejects_duplicate_source_key_even_if_absent_from_target(
        self, spark, operator
    ):
        with pytest.raises(PySparkException, match="is repeated"):
            operator(
                make_df(spark, "k int, a int", (1, 1)),
                make_df(spark, "k int, a int", (2, 1), (2, 1)),
                ["k"],
            ).collect()

    @pytest.mark.parametrize("tenants", [2, 64, 65])
    def test_selects_rows_after_either_watermark(self, spark, tenants):
        before = "2016-01-01"
        watermark = "2016-01-02 03:04:05"
        after = "2016-01-03"
        ddl = "t int, made timestamp_ntz, changed timestamp_ntz"
        watermarks_df = make_df(
            spark,
            ddl,
            (0, watermark, None),
            *((tenant, watermark, watermark) for tenant in range(1, tenants)),
        )
        source_df = make_df(
            spark,
            f"id string, {ddl}",
            *(
                ("old", 1, before, before),
                ("at mark", 1, watermark, None),
                ("new", 1, after, None),
                ("changed", 1, before, after),
            ),
            *(
                ("no mark", 0, before, before),
                ("new tenant", -1, before, None),
                ("undated", -1, None, None),
            ),
            ("no tenant", None, before, None),
        )
        expected = [
            ("changed",),
            ("new",),
            ("new tenant",),
            ("no mark",),
            ("no tenant",),
        ]
        assert (
            collect_sorted_rows(
                merge.filter_after_watermarks(source_df, watermarks_df, "t"), "id"
            )
            == expected
        )
        assert collect_sorted_rows(
            merge.filter_after_watermarks(
                source_df, watermarks_df, "t", inclusive=True
            ),
            "id",
        ) == [("at mark",), *expected]

    def test_last_override_takes_precedence(self, spark):
        overrides_df = make_df(
            spark,
            "k int, line int, fix string",
            (1, 2, "late"),
            (1, 1, "zearly"),
            (9, 3, "unused"),
        )
        assert collect_sorted_rows(
            merge.apply_overrides(
                make_df(spark, "k int", (1,), (2,)), overrides_df, "k", ["line"]
            )
        ) == [(1, "late"), (2, None)]


class TestJoins:
    def test_semi_anti_and_left_joins_handle_null_and_duplicate_keys(self, spark):
        parents_df = make_df(spark, "k int", (1,), (2,), (None,))
        children_df = make_df(spark, "k int, c string", (1, "a"), (1, "b"), (None, "c"))
        assert collect_sorted_rows(
            joins.restrict_to(parents_df, children_df, ["k"])
        ) == [(1,)]
        assert collect_sorted_rows(joins.anti_join(parents_df, children_df, ["k"])) == [
            (None,),
            (2,),
        ]
        assert collect_sorted_rows(
            joins.fan_out(parents_df, children_df, ["k"])
        ) == collect_sorted_rows(parents_df.join(children_df, "k", "left"))

    def test_latest_snapshot_does_not_fall_back_to_older_snapshots(self, spark):
        snapshots_df = make_df(
            spark, "site int, month int, day int", (1, 1, 15), (2, 1, 31), (1, 2, 45)
        )
        assert collect_sorted_rows(
            joins.filter_latest_snapshot(snapshots_df, "day"), "site", "day"
        ) == [(1, 45)]
        assert collect_sorted_rows(
            joins.filter_latest_snapshot(snapshots_df, "day", ["month"]), "site", "day"
        ) == [(1, 45), (2, 31)]


class TestWindows:
    def test_latest_per_key_preserves_nulls(self, spark):
        df = make_df(
            spark,
            "k int, at int, v string",
            (1, None, "undated"),
            (1, 1, "old"),
            (1, 2, None),
        )
        assert collect_sorted_rows(
            windows.latest_per_key(df, ["k"], ["at"], n=F.count("*"))
        ) == [(1, 2, None, 3)]

    def test_missing_periods_count_toward_trailing_window_length(self, spark):
        df = make_df(spark, "k int, p int, v int", (1, 1, 1), (1, 2, 10), (1, 4, 100))
        sums = [
            windows.trailing_sum("v", ["k"], F.col("p"), 2),
            windows.trailing_sum("v", ["k"], F.col("p"), 2, with_current=True),
            windows.running_total("v", ["k"], "p", 1000),
        ]
        assert collect_sorted_rows(df, "p", *sums) == [
            (1, 0, 1, 1001),
            (2, 1, 11, 1011),
            (4, 10, 100, 1111),
        ]

    def test_counter_deltas_count_only_increases_above_running_max(self, spark):
        readings_df = make_df(
            spark,
            "k int, p int, v int",
            (1, 1, 40),
            (1, 1, 100),
            (1, 2, 90),
            (1, 3, None),
            (1, 4, 130),
        )
        assert collect_sorted_rows(
            windows.compute_counter_deltas(readings_df, ["k"], "p", "v"), "p", "gained"
        ) == [(1, 100), (2, 0), (4, 30)]


class TestReshaping:
    def test_align_measures_fills_missing_values_with_zero(self, spark):
        measure_dfs = [
            make_df(spark, "k int, a int", (1, 1), (1, 2)),
            make_df(spark, "k int, b int", (1, 5), (2, None)),
        ]
        assert collect_sorted_rows(reshape.align_measures(measure_dfs, ["k"])) == [
            (1, 3, 5),
            (2, 0, 0),
        ]

    def test_events_are_aggregated_by_event_date(self, spark):
        df = make_df(spark, "found int, gone int, size int", (1, 2, 10), (2, None, 20))
        events = [
            (F.col("found"), {"large": F.col("size") > 10}),
            (F.col("gone"), {"freed": F.col("size")}),
        ]
        assert collect_sorted_rows(reshape.aggregate_events(df, [], "day", events)) == [
            (1, 0, 0),
            (2, 1, 10),
        ]

    def test_null_group_is_distinct_from_subtotal(self, spark):
        df = make_df(spark, "k int, member int", (1, 5), (1, None))
        assert collect_sorted_rows(
            reshape.with_subtotal(df, ["k"], "member", "all", F.count("*"))
        ) == [(1, None, 1), (1, "5", 1), (1, "all", 2)]

    def test_date_spines_include_only_start_dates_within_period(self, spark):
        single_row_df = spark.range(1).select()
        period = Period.days(date(2016, 2, 28), date(2016, 3, 1))
        assert collect_sorted_rows(spines.build_date_spine(spark, period)) == [
            ("2016-02-28",),
            ("2016-02-29",),
            ("2016-03-01",),
        ]
        assert collect_sorted_rows(spines.explode_weeks(single_row_df, period)) == [
            ("2016-02-29",)
        ]
        assert collect_sorted_rows(spines.explode_months(single_row_df, period)) == [
            ("2016-03-01",)
        ]
        assert (
            collect_sorted_rows(
                spines.explode_months(
                    single_row_df, Period.days(date(2016, 2, 2), date(2016, 2, 29))
                )
            )
            == []
        )


class TestGraphs:
    def test_connected_components_of_long_chain_star_and_pair(self, spark):
        chain = [(node, node + 1) for node in range(300)]
        star = [(2000, leaf) for leaf in range(1000, 1500)]
        edges_df = make_df(
            spark, "a bigint, b bigint", *chain, *star, (-1, -2), (-2, -1), (-9, -9)
        )
        component_stats_df = (
            graphs.connected_components(edges_df)
            .groupBy("component")
            .agg(F.min("node"), F.max("node"), F.count("*"))
        )
        assert collect_sorted_rows(component_stats_df.drop("component")) == [
            (-2, -1, 2),
            (0, 300, 301),
            (1000, 2000, 501),
        ]

    def test_resolve_roots_matches_sequential_traversal(self, spark):
        rng = random.Random(3)
        targets = {node: rng.randrange(200) for node in range(200)}
        targets |= {node: node + 1 for node in range(1000, 1100)} | {1100: 1063}
        targets |= {2000: 2001, 2001: 2002, 2002: 2003, 2003: 2000, 3000: 3000}

        def find_root(node: int) -> int:
            path = []
            while node not in path:
                path.append(node)
                node = targets[node]
            return min(path[path.index(node) :])

        roots_df = graphs.resolve_roots(
            make_df(spark, "node int, target int", *targets.items())
        )
        assert collect_sorted_rows(roots_df) == [
            (node, find_root(node)) for node in sorted(targets)
        ]
