"""Check joins, quantiles, neighbour search and connected components against brute-force results."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from vanelake.operators.bloom import apply_bloom_filter
from vanelake.operators.components import connected_components
from vanelake.operators.joins import (
    compute_covering_ranges,
    prepare_lookup,
    prune_to_matching_ranges,
    except_all_by_columns,
    null_safe_anti_join,
)
from vanelake.operators.neighbours import find_nearby_grid_nodes, find_nearby_pairs
from vanelake.operators.quantiles import (
    compute_exact_medians,
    percentile,
    with_cumulative_counts,
)
from vanelake.plans.monitoring.queries import delivery_report
from vanelake.session import session_settings
from vanelake.storage import materialize

LOCATION_SCHEMA = "city_name STRING, latitude DOUBLE, longitude DOUBLE"


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(2_000, True), (500, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, max_bytes, broadcast):
    lookup_df = prepare_lookup(
        create_df(spark, "id BIGINT, text STRING", [(1, "x" * 1_000)]), max_bytes
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.range(3).join(lookup_df, "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
        assert joined_df.count() == 1


def test_covering_ranges_exclude_largest_gaps():
    intervals = [(100, 101), (0, 1), (3, 4), (50, 50)]
    assert compute_covering_ranges(intervals, 1) == [(0, 101)]
    assert compute_covering_ranges(intervals, 3) == [(0, 4), (50, 50), (100, 101)]
    assert compute_covering_ranges([], 3) == []
    assert compute_covering_ranges([(0, 9), (2, 3), (5, 6), (20, 21)], 3) == [
        (0, 9),
        (20, 21),
    ]


def test_outlier_key_does_not_widen_pruning_ranges(spark):
    keys_df = create_df(spark, "id BIGINT", zip([2, 900, 903, None]))
    assert_same_rows(
        prune_to_matching_ranges(spark.range(1_000), keys_df, "id", 10),
        list(zip([2, 900, 901, 902, 903])),
    )


def test_pruning_pushes_down_filter_with_many_ranges(spark):
    keys_df = spark.range(50_000, 100_000, 2)
    pruned_df = prune_to_matching_ranges(
        materialize(spark.range(200_000)), keys_df, "id", 1
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,",
        get_physical_plan(pruned_df, "formatted"),
    )
    assert keys_df.subtract(pruned_df).isEmpty() and pruned_df.count() < 50_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    filtered_df = apply_bloom_filter(df, keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 12_000


def test_delivery_report_filters_before_shuffle_without_sorting(spark, sample_data):
    plan = get_physical_plan(delivery_report(spark, sample_data))
    assert "Sort" not in plan
    assert plan.index("Exchange hashpartitioning(content") < plan.index(
        "BroadcastHashJoin"
    )


def test_anti_join_treats_null_keys_as_equal(spark):
    left_df = create_df(
        spark, "a INT, b INT", [(1, None), (1, 2), (None, None), (1, 2)]
    )
    right_df = create_df(spark, "a INT, b INT", [(1, None), (None, None), (None, None)])
    assert collect_sorted_rows(null_safe_anti_join(left_df, right_df, ["a", "b"])) == [
        (1, 2),
        (1, 2),
    ]


def test_except_all_computes_multiset_difference(spark):
    left_counts = Counter({None: 25_003, "a": 2, "b": 1, "c": 3})
    right_counts = Counter({None: 5_002, "a": 2, "b": 4, "d": 1})
    left_rows = [(n % 2, key) for n, key in enumerate(left_counts.elements())]
    left_df = create_df(spark, "n INT, key STRING", left_rows)
    right_df = create_df(spark, "key STRING", zip(right_counts.elements()))
    result_df = except_all_by_columns(left_df, right_df, ["key"]).groupBy("key").count()
    assert dict(collect_sorted_rows(result_df)) == left_counts - right_counts


def test_quantiles_from_counts_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.randrange(9) for _ in range(size))
        for size in (1, 2, 20, 21, 60)
    }
    df = create_df(
        spark, "key INT, value INT", [(k, v) for k in groups for v in groups[k]]
    )
    counts_df = df.groupBy("key", "value").count().withColumnRenamed("count", "n")
    grouped_counts = with_cumulative_counts(counts_df, ["key"], "value").groupBy("key")
    expected = [
        (size, float(statistics.median(values)), values[math.ceil(size * 95 / 100) - 1])
        for size, values in groups.items()
    ]
    medians_df = compute_exact_medians(
        df, ["key"], "value", resolution=1, wanted=F.lit(True)
    )
    assert_same_rows(
        medians_df.join(grouped_counts.agg(percentile("value", 95)), "key"), expected
    )


def test_medians_are_exact_for_values_spaced_below_resolution(spark):
    rng = random.Random(2)
    widths = {20_000: 10, 5_001: 1e-3, 4_000: 1e-9, 2: 1e-14}
    groups = {
        n: [0.0, 7.004, *(7 + w * rng.random() for _ in range(n))]
        for n, w in widths.items()
    }
    df = create_df(
        spark, "key INT, value DOUBLE", [(k, v) for k in groups for v in groups[k]]
    )
    medians_df = compute_exact_medians(
        df, ["key"], "value", resolution=0.01, wanted=F.col("spread") > 7
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(groups[key]) for key in groups
    }


def distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, coords) for coords in (a, b))
    cosine = math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
    return 6371 * math.acos(max(-1, min(1, cosine + math.sin(lat_a) * math.sin(lat_b))))


def generate_locations(count: int) -> dict[str, tuple[float, float]]:
    rng, locations = random.Random(count), {}
    for i in range(count):
        lat, lon, lon_spread = [(0, 0, 2), (60, 180, 4), (88, 0, 180), (-88, 0, 180)][
            i % 4
        ]
        longitude = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
        locations[str(i)] = (lat + rng.uniform(-2, 2), longitude)
    return locations


def test_finds_neighbours_at_poles_and_across_antimeridian(spark):
    locations = generate_locations(120)
    invalid_rows = [
        ("north", 90.5, 0.0),
        ("unknown", None, 0.0),
        ("nan", 0.0, float("nan")),
    ]
    locations_df = create_df(
        spark,
        LOCATION_SCHEMA,
        [(name, *coords) for name, coords in locations.items()] + invalid_rows,
    )
    expected = [
        (a, b)
        for a, b in product(locations, locations)
        if distance(locations[a], locations[b]) <= 150
    ]
    assert_same_rows(find_nearby_pairs(locations_df, 150), expected)


def test_finds_grid_nodes_at_poles_and_across_antimeridian(spark):
    locations = generate_locations(12)
    locations_df = create_df(
        spark, LOCATION_SCHEMA, [(name, *coords) for name, coords in locations.items()]
    )
    nodes = list(product(range(-89, 90), range(-180, 180)))
    expected = [
        (name, *node)
        for name, coords in locations.items()
        for node in nodes
        if distance(coords, node) <= 200
    ]
    assert_same_rows(
        find_nearby_grid_nodes(locations_df, 200).drop("distance_km"), expected
    )


@pytest.mark.parametrize("batch_size", [1, 10_000], ids=["many shares", "one share"])
def test_connected_components_of_path_star_and_cycle_graphs(spark, batch_size):
    path = range(0, 1_000)
    star = range(1_000, 2_000)
    cycle = range(2_000, 2_003)
    edges = [
        *zip(path, path[1:]),
        *((star[0], n) for n in star),
        *product(cycle, cycle),
        (999, 999),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        labels_df = connected_components(create_df(spark, "a INT, b INT", edges))
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(labels_df):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(path),
        set(star),
        set(cycle),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
