"""Test operators against brute-force reference results on both the small- and large-input code paths."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentalmart.functions.patterns import search_pattern
from rentalmart.operators.baskets import find_frequent_pairs
from rentalmart.operators.changes import merge_changes
from rentalmart.operators.constraints import (
    ConstrainedTable,
    count_violations,
    find_orphan_keys,
)
from rentalmart.operators.frames import create_small_df
from rentalmart.operators.graphs import connected_components, shortest_paths
from rentalmart.operators.key_ranges import key_ranges
from rentalmart.operators.key_sets import key_filter
from rentalmart.operators.numbering import with_row_number
from rentalmart.operators.periods import find_overlapping_pairs, remove_overlaps
from rentalmart.operators.running import (
    running_count,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from rentalmart.operators.skew import explode_range
from rentalmart.operators.text_joins import (
    edit_distance_join,
    like_candidates,
    like_join,
    trigram_candidates,
    trigram_join,
)
from rentalmart.operators.turns import NEVER, resolve_claims
from rentalmart.sources.files import get_java_class
from tests.helpers import collect_multiset, rows

fast_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def create_text_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "text string")


def random_texts(rng, alphabet, count, max_length):
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_for_any_partitioning(
    spark, either_size, partitions
):
    ids = random.Random(1).sample(range(-(2**40), 2**40), 200)
    df = create_small_df(spark, [(i,) for i in ids], "id bigint").repartition(
        partitions
    )
    assert sorted(rows(with_row_number(df, "n", ["id"], start=2**33))) == list(
        enumerate(sorted(ids), 2**33)
    )


def test_unordered_row_numbers_are_contiguous_across_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).filter("id < 15 OR id BETWEEN 50 AND 71")
    row_numbers, ids = zip(*rows(with_row_number(df, "n")))
    assert sorted(row_numbers) == list(range(1, 38)) and len(set(ids)) == 37


@pytest.mark.parametrize("order", [["ticket"], []])
def test_row_numbers_are_stable_after_shuffle_output_loss(spark, as_if_large, order):
    # The input is nondeterministic: every evaluation generates new UUIDs.
    tickets = spark.range(0, 200, numPartitions=4).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS ticket"
    )
    numbered_df = with_row_number(tickets.repartition("ticket"), "n", order)
    first_result = collect_multiset(numbered_df)
    spark_env = get_java_class(spark, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_multiset(numbered_df.select("*")) == first_result
    assert sorted(n for n, _ in first_result) == list(range(1, 201))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, either_size, keys):
    rng = random.Random(2)
    data = [
        (rng.choice([0, 0, rng.randrange(40)]), pos, rng.choice([None, *range(-5, 6)]))
        for pos in range(150)
    ]
    value = F.col("value")
    result = with_running_aggregates(
        create_small_df(spark, data, "key int, at int, value int"),
        keys,
        [F.desc("at")],
        rows=running_count(),
        total=running_sum(value),
        low=running_min(value),
        high=running_max(value),
    )

    def compute_expected(key, pos):
        preceding = [v for k, p, v in data if p > pos and (k == key or not keys)]
        non_null = [v for v in preceding if v is not None]
        return (
            len(preceding),
            sum(non_null),
            min(non_null, default=None),
            max(non_null, default=None),
        )

    assert collect_multiset(result) == Counter(
        (*row, *compute_expected(*row[:2])) for row in data
    )


def test_explode_range_emits_every_value_in_inclusive_range(spark, either_size):
    ranges = [(0, 10), (5, 5), (3, 2), (-4, 1)]
    result = explode_range(
        create_small_df(spark, ranges, "a int, b int"), F.col("a"), F.col("b"), "n"
    )
    assert collect_multiset(result) == Counter(
        (a, b, n) for a, b in ranges for n in range(a, b + 1)
    )


def test_resolve_claims_matches_sequential_processing(spark, either_size):
    rng = random.Random(3)
    claims = []
    for seq in range(1500):
        resource = rng.choice([0, 0, 1, rng.randrange(2, 200)])
        released = (
            NEVER
            if resource and rng.random() < 0.05
            else seq + rng.choice([1, 2, 3, 30])
        )
        claims.append((resource, seq, rng.random() < 0.8, released))

    held_until, expected = {}, Counter()
    for resource, seq, eligible, released in claims:
        busy = seq < held_until.get(resource, 0)
        if eligible and not busy:
            held_until[resource] = released
        expected[resource, seq, eligible, released, busy] += 1

    claims_df = create_small_df(
        spark, claims, "resource int, seq bigint, eligible boolean, released bigint"
    )
    assert collect_multiset(resolve_claims(claims_df, "resource")) == expected


def test_removes_and_detects_period_overlaps(spark, either_size):
    rng = random.Random(4)
    starts = [
        (rng.choice([0, rng.randrange(20)]), i, rng.randrange(60)) for i in range(120)
    ]
    data = [
        (key, i, start, start + rng.choice([1, 1, 2, 5, 40]))
        for key, i, start in starts
    ]
    periods = create_small_df(spark, data, "key int, id int, start int, end int")

    disjoint_periods = rows(remove_overlaps(periods, "key", "id"))
    covered = {(key, t) for key, _, start, end in data for t in range(start, end)}
    assert sorted(
        (key, t) for key, start, end in disjoint_periods for t in range(start, end)
    ) == sorted(covered)

    pairs = find_overlapping_pairs(periods, "key", "id").select(
        "earlier.id", "later.id"
    )
    expected = [
        [a[1], b[1]]
        for a, b in combinations(data, 2)
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    assert sorted(map(sorted, rows(pairs))) == expected


def test_shortest_paths_in_long_chains_and_cycles(spark):
    edges = [(n, n + 1) for n in range(40)] + [(40, 30), (3, 9), (5, 5), (0, 1)]
    expected = Counter()
    for source in range(41):
        seen, frontier, depth = {source}, {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - seen:
            seen, depth = seen | frontier, depth + 1
            expected.update((source, target, depth) for target in frontier)
    assert (
        collect_multiset(
            shortest_paths(create_small_df(spark, edges, "source int, target int"))
        )
        == expected
    )


def test_connected_components_of_chains_stars_and_pairs(spark, either_size):
    nodes = random.Random(5).sample(range(2**62, 2**62 + 10**6), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    paired = nodes[800:]
    groups = [chain, star, *zip(paired[::2], paired[1::2])]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *groups[2:],
        (7, 7),
    ]
    result = connected_components(
        create_small_df(spark, edges, "source bigint, target bigint")
    )
    assert collect_multiset(result) == Counter(
        (node, min(group), len(group)) for group in groups for node in group
    )


def test_frequent_pairs_with_large_baskets(spark, either_size):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(150), size)
        for size in [100, 60, 60, 40, 5, 4] + [1, 2, 3] * 60
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    items_df = create_small_df(
        spark,
        [(b, i) for b, basket in enumerate(baskets) for i in basket],
        "basket int, film int",
    )
    assert collect_multiset(
        find_frequent_pairs(items_df, ["basket"], "film")
    ) == Counter((*p, n) for p, n in pair_counts.items() if n > 1)


def test_frequent_pairs_avoids_enumerating_pairs_of_single_huge_basket(spark):
    huge_basket_df = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("film")
    )
    items_df = huge_basket_df.union(
        create_small_df(spark, [(1, 5), (1, 9), (1, -1)], "basket int, film bigint")
    )
    assert rows(find_frequent_pairs(items_df, ["basket"], "film")) == [(5, 9, 2)]


def test_like_join(spark, either_size):
    rng = random.Random(7)
    titles = random_texts(rng, "aabb%_\\\n😀", 150, 24)
    fragments = random_texts(rng, "aabb%_\\😀", 150, 6) + [
        title[1:] for title in titles[::5]
    ]
    patterns = (
        create_text_df(spark, fragments)
        .select(search_pattern("text").alias("pattern"))
        .distinct()
    )
    patterns = patterns.filter(F.col("pattern").rlike("[^%_]"))

    def matches_like(pattern, text):
        tokens = re.findall(r"(?s)\\.|.", pattern)
        return re.fullmatch(
            "(?s)"
            + "".join({"%": ".*", "_": "."}.get(t, re.escape(t[-1])) for t in tokens),
            text,
        )

    expected = Counter(
        (p, t) for (p,), t in product(rows(patterns), titles) if matches_like(p, t)
    )
    assert (
        collect_multiset(
            like_join(patterns, create_text_df(spark, titles)).select("pattern", "text")
        )
        == expected
    )


def test_like_candidates_stay_selective_despite_long_common_substring(spark):
    patterns = spark.range(100).selectExpr(
        "format_string('%%the matrix%%%05d%%', id * 7) pattern"
    )
    titles = spark.range(2000).selectExpr("format_string('the matrix %05d', id) text")
    assert like_candidates(patterns, titles).count() < 1000


def test_like_candidates_for_hot_substring_are_spread_across_partitions(spark):
    patterns = spark.range(500).selectExpr(
        "concat('%the matrix', repeat('_', int(id)), '%') pattern"
    )
    titles = spark.range(10_000).selectExpr("format_string('the matrix %05d', id) text")
    partition_sizes = dict(
        rows(like_candidates(patterns, titles).groupBy(F.spark_partition_id()).count())
    )
    assert (
        sum(partition_sizes.values()) == 5_000_000
        and max(partition_sizes.values()) < 1_250_000
    )


def test_trigram_candidates_prune_pairs_sharing_only_one_rare_trigram(spark):
    left = create_text_df(spark, ["abcdefgh"])
    right = create_text_df(spark, ["abcxyzuv", "bcd.cde.def", "efg-fgh-bcx"])
    assert ("abcxyzuv",) not in rows(
        trigram_candidates(left, right, 0.6).select("right")
    )


@pytest.mark.parametrize("threshold", [0.25, 0.6, 1.0])
def test_trigram_join(spark, threshold):
    rng = random.Random(8)
    left = random_texts(rng, "ab😀", 150, 9) + random_texts(rng, "abcdefgh", 60, 60)
    left += random_texts(rng, "abcdefghij", 5, 900)
    edits = [
        (text, rng.randint(0, len(text)), rng.randint(0, len(text) // 2))
        for text in left * 3
    ]
    right = sorted(
        {
            text[:pos] + rng.choice(["", "c", "hg"]) + text[pos + length :]
            for text, pos, length in edits
        }
    )
    trigrams = {text: set(re.findall("(?=(...))", text)) for text in left + right}

    expected = Counter()
    for a, b in product(set(left), right):
        if (
            trigrams[a]
            and (
                similarity := len(trigrams[a] & trigrams[b])
                / len(trigrams[a] | trigrams[b])
            )
            >= threshold
        ):
            expected[a, b, similarity] += 1
    assert (
        collect_multiset(
            trigram_join(
                create_text_df(spark, set(left)),
                create_text_df(spark, right),
                threshold,
            )
        )
        == expected
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join(spark, limit):
    rng = random.Random(9)
    left = random_texts(rng, "añ😀", 80, 8)
    right = random_texts(rng, "añ😀", 80, 8)

    def levenshtein(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    expected = Counter(
        (a, b, d) for a, b in product(left, right) if (d := levenshtein(a, b)) <= limit
    )
    assert (
        collect_multiset(
            edit_distance_join(
                create_text_df(spark, left), create_text_df(spark, right), limit
            )
        )
        == expected
    )


change_strategy = st.tuples(
    st.sampled_from("IUD"), st.sampled_from([None, 1, 2, 3]), st.none() | st.text("ab")
)


@fast_hypothesis_settings
@given(st.lists(change_strategy, min_size=3))
def test_merge_changes_is_order_independent_and_idempotent(spark, change_log):
    state = {1: "stored", 4: None}
    snapshot = create_small_df(spark, state.items(), "id int, value string")
    for op, key, value in change_log:
        if op == "D":
            state.pop(key, None)
        elif key is not None:
            state[key] = value
    sequenced = [(seq, *change) for seq, change in enumerate(change_log)]
    changes = create_small_df(
        spark,
        sequenced[::-1] + sequenced[::2],
        "seq int, op string, id int, value string",
    )
    merged_df = merge_changes(snapshot, changes, ["id"])
    assert (
        collect_multiset(merged_df)
        == collect_multiset(merge_changes(merged_df, changes, ["id"]))
        == Counter(state.items())
    )


@pytest.mark.parametrize(
    ("extra", "violations"),
    [
        ([], 0),
        ([(None, "c", 5, 1)], 1),
        ([(4, None, 5, 1)], 1),
        ([(65, "c", 5, 1), (-63, "d", 5, 1), (63, "e", 5, 1)], 0),
        ([(1, "c", 5, 1)], 2),
        ([(4, "a", 5, 1)], 2),
        ([(4, "c", 13, 1)], 1),
        ([(4, "c", 5, 9), (5, "d", 5, 9)], 2),
        ([(4, "c", 5, 65)], 1),
        ([(1, "a", 5, 9)], 2),
    ],
)
def test_each_violating_row_counts_once(spark, extra, violations):
    valid_rows = [(1, "a", 5, 1), (2, "b", None, None), (3, "b", None, 1)]
    tables = [
        ConstrainedTable(
            create_small_df(spark, data, "id int, name string, month int, shop int"),
            key="id",
            required=["name"],
            unique=[["name", "month"]],
            rules=["month BETWEEN 1 AND 12"],
            parents={"shop": create_small_df(spark, [(1,), (1,), (None,)], "shop int")},
        )
        for data in (valid_rows, valid_rows + extra)
    ]
    assert count_violations(tables) == [0, violations]


def test_find_orphan_keys_supports_composite_keys_with_different_column_names(spark):
    child = create_small_df(
        spark, [(1, "a"), (1, "b"), (1, "b"), (2, None)], "x int, y string"
    )
    parent = create_small_df(spark, [(1, "a"), (2, "b")], "p int, q string")
    assert rows(find_orphan_keys(child, parent, ["x", "y"], ["p", "q"])) == [
        (1, "b", 2)
    ]


@pytest.mark.parametrize(
    "keys", [[], [None], [-(2**63), -1, 0, 2**63 - 1], [n**3 for n in range(100)]]
)
def test_key_ranges_cover_all_keys_and_exclude_large_gaps(spark, keys):
    keys_df = create_small_df(spark, zip(keys), "id bigint")
    assert collect_multiset(
        keys_df.union(spark.range(2**40, 2**40 + 1)).filter(key_ranges(keys_df, "id"))
    ) == collect_multiset(keys_df.dropna())


@pytest.mark.parametrize(
    "wanted",
    [[], [None], [None, -(2**63), -4097, -1, 0, 63, 63, 64, 4095, 8192, 2**63 - 1]],
)
def test_key_filter_returns_exactly_the_matching_rows(spark, either_size, wanted):
    keys = [
        None,
        -(2**63),
        1 - 2**63,
        *range(-4200, 8300),
        0,
        2**32,
        2**63 - 2,
        2**63 - 1,
    ]
    df = create_small_df(spark, enumerate(keys), "place int, key bigint")
    apply_filter = key_filter(create_small_df(spark, zip(wanted), "key bigint"), "key")
    assert collect_multiset(apply_filter(df)) == Counter(
        row for row in enumerate(keys) if row[1] in set(wanted) - {None}
    )


def test_key_filter_avoids_broadcast_when_keys_are_too_sparse_for_bitmaps(
    spark, as_if_large
):
    filtered_df = key_filter(spark.range(0, 200_000 * 4096, 4096), "id")(
        spark.range(10_000)
    )
    assert sorted(rows(filtered_df)) == [(0,), (4096,), (8192,)]
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
