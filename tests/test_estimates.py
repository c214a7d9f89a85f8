"""Compare approximate and sampled results with exact results. Payloads built here are synthetic."""

import json
import math
from collections import defaultdict
from pathlib import Path

import pytest

from tests.awkward_data import HOUR, MARCH_15
from tests.building import create_messages_df, payload
from tests.comparing import (
    assert_same_rows,
    parse_json_object,
    read_records,
    collect_sorted_rows,
)
from vanelake.jobs.sampling import sample_payloads
from vanelake.plans.payloads.queries import sample_payloads_per_city
from vanelake.plans.weather.queries import approx_temperature_quantiles
from vanelake.reports.topic import distinct_observations


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_quantile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    temperatures_by_city = defaultdict(list)
    for row in read_records(data_dir, "weather_readings"):
        city = row["city_name"]
        temperature = row["temperature_celsius"]
        if (
            None not in (city, temperature, row["event_timestamp_ms"])
            and -90 <= temperature <= 60
        ):
            temperatures_by_city[city].append(temperature)
            temperatures_by_city[None].append(temperature)

    result = collect_sorted_rows(approx_temperature_quantiles(spark, data_dir))
    assert len(result) == len(temperatures_by_city)
    for city, count, *estimates in result:
        values = temperatures_by_city[city]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * count - 1
            )


def test_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    ids_by_hour = {0: range(3), 1: range(40_000), 2: range(30_000, 50_000)}
    values = [
        payload(ms=MARCH_15 + hour * HOUR, id=obs_id % 7, sys={"id": 1}, dt=obs_id // 7)
        for hour, ids in ids_by_hour.items()
        for obs_id in ids
    ]
    messages_df = create_messages_df(spark, [*values, payload(id=1, dt=1), b"broken"])
    exact = {
        MARCH_15 // HOUR + hour: (len(ids),) * 2 for hour, ids in ids_by_hour.items()
    }
    exact[None] = (len(values), 50_000)

    baseline = collect_sorted_rows(distinct_observations(messages_df))
    assert len(baseline) == len(exact)
    for hour, count, estimate in baseline:
        assert (count, estimate) == (
            exact[hour][0],
            pytest.approx(exact[hour][1], rel=0.05),
        )
    expected = [(hour, 2 * count, estimate) for hour, count, estimate in baseline]
    assert_same_rows(
        distinct_observations(messages_df.union(messages_df).repartition(3)), expected
    )


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_sampling_is_unbiased_and_writes_complete_payloads(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    strata = defaultdict(dict)
    for row in read_records(data_dir, "topic_messages"):
        if parse_json_object(row["msg_value"]) is not None:
            position = row["msg_partition"], row["msg_offset"]
            strata[decode_key(row["msg_key"])][position] = row["msg_value"].decode()

    samples = collect_sorted_rows(
        sample_payloads_per_city(spark, data_dir, str(tmp_path / "samples"))
    )
    ranks, in_first_half = defaultdict(set), []
    for city, rank, population, *position, text in samples:
        assert (population, text) == (len(strata[city]), strata[city][tuple(position)])
        ranks[city].add(rank)
        if population >= 100:
            in_first_half.append(
                sorted(strata[city]).index(tuple(position)) < population / 2
            )
    assert ranks == {
        city: set(range(1, min(len(strata[city]), 20) + 1)) for city in strata
    }
    assert len({sample[3:5] for sample in samples}) == len(samples)
    assert abs(sum(in_first_half) / len(in_first_half) - 0.5) <= 0.01 + 2 / math.sqrt(
        len(in_first_half)
    )

    files = Path(tmp_path, "samples").glob("part-*")
    written = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert sorted(map(repr, written)) == sorted(
        repr(json.loads(sample[-1])) for sample in samples
    )


def test_sampling_is_independent_of_input_partitioning(spark):
    df = create_messages_df(spark, [payload(temp=temp) for temp in range(200)])
    assert_same_rows(
        sample_payloads(df.repartition(5)), sample_payloads(df.coalesce(1))
    )


def decode_key(key: bytes | None) -> str | None:
    try:
        return None if key is None else key.decode()
    except UnicodeDecodeError:
        return None
