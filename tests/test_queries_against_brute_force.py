"""Tests for queries with no SQL equivalent, checked against brute-force results or invariants."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from skylull.queries import (
    delays,
    estimates,
    networks,
    recovery,
    streams,
    traffic,
    traffic_sql,
)
from skylull.queries.shared_sql import CURRENT_FILED, LOCKDOWNS, TRACKED
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.comparison import sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("chosen_plans")


@pytest.fixture
def select(duck):
    with_clause = f"WITH {LOCKDOWNS}, {TRACKED}, {CURRENT_FILED}"
    return lambda query: duck.sql(f"{with_clause} {query}").fetchall()


def test_preview_returns_up_to_ten_cleaned_rows(spark, tables, duck):
    clean_rows = duck.sql(traffic_sql.CLEAN_TRACKED_FLIGHTS).fetchall()
    preview_rows = collect_sorted(traffic.preview_clean_flights(spark, tables))
    assert len(preview_rows) == min(10, len(clean_rows))
    assert Counter(preview_rows) <= Counter(clean_rows)


def test_stream_deduplication_keeps_one_source_row_per_flight(spark, tables, select):
    rows = select("""SELECT icao24, firstseen, origin, destination, typecode, lastseen
        FROM tracked WHERE icao24 IS NOT NULL AND firstseen IS NOT NULL""")
    deduplicated = collect_sorted(streams.stream_dedupe_tracked(spark, tables))
    assert [row[:2] for row in deduplicated] == sort_rows({row[:2] for row in rows})
    assert set(deduplicated) <= set(rows)


def test_delay_percentiles_are_within_rank_tolerance(spark, tables, select):
    groups = select(
        """SELECT destination, year, list(delay_arrival ORDER BY delay_arrival) FROM filed
        WHERE destination IS NOT NULL AND year IS NOT NULL AND delay_arrival IS NOT NULL
        GROUP BY ALL"""
    )
    result = collect_sorted(delays.approx_delay_percentiles(spark, tables))
    for (*key, values), row in zip(sort_rows(groups), result, strict=True):
        assert row[:3] == (*key, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            tolerance = 0.002 * len(values) + 1
            min_rank = math.ceil(quantile * len(values) - tolerance)
            max_rank = int(quantile * len(values) + tolerance)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_active_aircraft_estimates_are_within_tolerance(spark, tables, select):
    exact_counts = select(
        """SELECT origin, year, month, count(*), count(DISTINCT icao24) FROM tracked
        WHERE origin IS NOT NULL AND icao24 IS NOT NULL AND year IS NOT NULL
        GROUP BY origin, year, ROLLUP (month)"""
    )
    result = collect_sorted(recovery.approx_active_aircraft(spark, tables))
    for expected, row in zip(sort_rows(exact_counts), result, strict=True):
        assert row[:4] == expected[:4]
        assert row[4] == pytest.approx(expected[4], rel=0.05, abs=1)


def test_change_points_minimise_squared_error(spark, tables, select):
    counts = group_by_key(
        select(
            """SELECT origin, (year - 2019) * 12 + month - 1 AS step, count(*) FROM tracked
            WHERE origin IS NOT NULL AND step BETWEEN 0 AND 46 GROUP BY ALL"""
        )
    )
    result = collect_sorted(recovery.traffic_change_points(spark, tables))
    assert [row[0] for row in result] == sorted(counts)
    for origin, first_change, second_change, *segment_means, error in result:
        series = np.bincount(*zip(*counts[origin]), minlength=47)
        cost = {
            (a, b): series[a:b].var() * (b - a) for a, b in combinations(range(48), 2)
        }
        errors = {
            (a, b): cost[0, a] + cost[a, b] + cost[b, 47]
            for a, b in combinations(range(1, 47), 2)
        }
        change_points = tuple(
            (day.year - 2019) * 12 + day.month - 1
            for day in (first_change, second_change)
        )
        assert [error, errors[change_points]] == pytest.approx(
            [min(errors.values())] * 2, abs=1e-7
        )
        assert segment_means == pytest.approx(
            [segment.mean() for segment in np.split(series, change_points)]
        )


def test_pagerank_matches_linear_system_solution(spark, tables, select):
    edges_by_phase = group_by_key(
        select("""SELECT phase, origin, destination, count(*) FROM tracked
            WHERE origin <> destination AND phase IS NOT NULL GROUP BY ALL""")
    )
    expected = {
        (phase, airport): score
        for phase, edges in edges_by_phase.items()
        for airport, score in brute_force.pagerank(edges).items()
    }
    result = collect_sorted(networks.airport_pagerank(spark, tables))
    assert len(result) == len(expected)
    assert {row[:2]: row[2] for row in result} == pytest.approx(expected, rel=1e-7)


def test_connected_components_match_brute_force(spark, tables, select):
    edges_by_lockdown = group_by_key(
        select("""SELECT DISTINCT lockdown_name, origin, destination
            FROM tracked JOIN lockdowns ON firstseen BETWEEN starts AND ends
            WHERE origin <> destination""")
    )
    expected = []
    for name, edges in edges_by_lockdown.items():
        labels = brute_force.components(edges)
        sizes = Counter(labels.values())
        expected += [
            (name, airport, label, sizes[label]) for airport, label in labels.items()
        ]
    assert collect_sorted(
        networks.lockdown_network_components(spark, tables)
    ) == sort_rows(expected)


def test_fastest_paths_match_dijkstra(spark, tables, select):
    edges_by_phase = group_by_key(
        select(
            """SELECT phase, origin, destination, list_sort(list(duration))[(count(*) + 1) // 2]
            FROM tracked WHERE origin <> destination AND duration > 0 AND duration < 64800
            GROUP BY ALL"""
        )
    )
    expected = [
        (phase, airport, *cost_and_hops)
        for phase, edges in edges_by_phase.items()
        for airport, cost_and_hops in brute_force.shortest_paths(edges, "EHAM").items()
        if airport != "EHAM"
    ]
    assert collect_sorted(networks.fastest_paths_from_hub(spark, tables)) == sort_rows(
        expected
    )


def test_earliest_arrivals_match_connection_scan(spark, tables, select):
    timetable = select(
        """SELECT lockdown_name, origin, destination, date_trunc('second', firstseen), lastseen
        FROM tracked JOIN lockdowns ON firstseen >= starts AND lastseen <= ends
        WHERE origin <> destination AND lastseen > firstseen ORDER BY firstseen"""
    )
    earliest = {}
    for name, origin, destination, departure_time, arrival_time in timetable:
        origin_arrival = earliest.get((name, origin), datetime.max).replace(
            microsecond=0
        )
        if origin == "EHAM" or departure_time - origin_arrival >= timedelta(
            seconds=2700
        ):
            earliest[name, destination] = min(
                arrival_time, earliest.get((name, destination), arrival_time)
            )
    expected = [
        (*key, arrival) for key, arrival in earliest.items() if key[1] != "EHAM"
    ]
    assert collect_sorted(
        networks.earliest_arrival_from_hub(spark, tables)
    ) == sort_rows(expected)


def test_communities_are_locally_optimal_under_moves_and_merges(spark, tables, select):
    edges = select(
        "SELECT origin, destination, count(*) FROM tracked WHERE origin <> destination GROUP BY ALL"
    )
    result = collect_sorted(networks.airport_communities(spark, tables))
    components = brute_force.components(edges)
    assert [row[0] for row in result] == sorted(components)
    communities = {airport: label for airport, label, _ in result}
    for airport, label in communities.items():
        assert label <= airport and communities[label] == label
        assert components[label] == components[airport]
    for modularity in {row[2] for row in result}:
        assert modularity == pytest.approx(brute_force.modularity(edges, communities))
        assert modularity >= brute_force.modularity(
            edges, {code: code[:2] for code in communities}
        )
        assert brute_force.best_modularity_gain(edges, communities) <= 0.001


def test_lockdown_effects_match_flight_level_regression(spark, tables, select):
    periods = sort_rows(select("FROM lockdowns"))
    flights_by_route = group_by_key(
        select("""SELECT (origin, destination), duration, firstseen FROM tracked
            WHERE origin <> destination AND duration < 64800""")
    )
    blocks = [np.zeros((1, len(periods) + 1))] + [
        np.array(
            [
                [y, *(start <= t <= end for _, start, end in periods)]
                for y, t in flights
            ],
            float,
        )
        for flights in flights_by_route.values()
    ]
    centred = np.vstack([block - block.mean(axis=0) for block in blocks])
    design_matrix = centred[:, 1:]
    effects, _, rank, _ = np.linalg.lstsq(design_matrix, centred[:, 0])
    counts = np.vstack(blocks)[:, 1:].sum(axis=0)

    result = collect_sorted(estimates.lockdown_effect_regression(spark, tables))
    assert [row[:2] for row in result] == [
        (p[0], count) for p, count in zip(periods, counts)
    ]
    for column, (_, _, effect) in enumerate(result):
        is_identifiable = (
            np.linalg.matrix_rank(np.delete(design_matrix, column, axis=1)) < rank
        )
        assert effect == (
            pytest.approx(effects[column], abs=1e-6) if is_identifiable else None
        )


def test_bootstrap_intervals_match_normal_approximation(spark, tables, select):
    airports = select(
        """SELECT origin, list(delay_departure) FILTER (phase = 'before') AS earlier,
            list(delay_departure) FILTER (phase = 'during') AS later
        FROM current_filed WHERE origin IS NOT NULL AND delay_departure IS NOT NULL
        GROUP BY origin HAVING len(earlier) >= 20 AND len(later) >= 20"""
    )
    result = collect_sorted(estimates.bootstrap_delay_change(spark, tables))
    mismatch_count = 0
    for (origin, before, during), row in zip(sort_rows(airports), result, strict=True):
        change = np.mean(during) - np.mean(before)
        std_error = math.sqrt(
            sum(np.var(sample, ddof=1) / len(sample) for sample in (before, during))
        )
        assert row[:4] == (origin, len(before), len(during), pytest.approx(change))
        normal_interval = (change - 1.96 * std_error, change + 1.96 * std_error)
        mismatch_count += row[4:] != pytest.approx(
            normal_interval, abs=0.75 * std_error
        )
    assert mismatch_count <= len(result) / 20


def test_airports_are_assigned_to_nearest_centroid(spark, tables, select):
    counts = group_by_key(
        select(
            """SELECT origin, (year - 2019) * 4 + quarter(day) - 1 AS step, count(*) FROM tracked
            WHERE origin IS NOT NULL AND step BETWEEN 0 AND 15 GROUP BY origin, step
            QUALIFY sum(count(*)) OVER (PARTITION BY origin) >= 30"""
        )
    )
    result = collect_sorted(estimates.cluster_airport_recovery(spark, tables))
    assert [row[0] for row in result] == sorted(counts)
    members = group_by_key((cluster, *profile) for _, _, profile, cluster, _ in result)
    assert sorted(members) == list(
        range(min(4, len({tuple(row[2]) for row in result})))
    )
    for origin, flight_count, profile, cluster, distance in result:
        quarterly_counts = np.bincount(*zip(*counts[origin]), minlength=16)
        assert (flight_count, profile) == (
            quarterly_counts.sum(),
            pytest.approx(quarterly_counts / flight_count),
        )
        distances = {
            c: math.dist(profile, np.mean(rows, axis=0)) for c, rows in members.items()
        }
        assert [distances[cluster], min(distances.values())] == pytest.approx(
            [distance] * 2, abs=1e-9
        )


def test_forecast_covers_every_origin_with_history(spark, tables, select):
    expected = select("""SELECT origin, make_date(2022, ahead::INT, 1),
            count(*) FILTER (year = 2022 AND month = ahead)
        FROM tracked, range(9, 12) months(ahead) WHERE origin IS NOT NULL
        GROUP BY origin, ahead HAVING min(day) < DATE '2022-09-01'""")
    result = collect_sorted(estimates.forecast_airport_traffic(spark, tables))
    assert [row[:3] for row in result] == sort_rows(expected)
    assert all(0 <= row[3] < math.inf for row in result)


def test_predicts_finite_arrival_delay_for_every_holdout_flight(spark, tables, select):
    expected = select("""SELECT flight_id, delay_arrival FROM current_filed
        WHERE filed_departure >= DATE '2022-01-01'
            AND delay_departure IS NOT NULL AND delay_arrival IS NOT NULL""")
    result = collect_sorted(estimates.predict_arrival_delay(spark, tables))
    assert [row[:2] for row in result] == sort_rows(expected)
    assert all(math.isfinite(row[2]) for row in result)


def test_predicts_late_departure_probability_for_every_holdout_flight(
    spark, tables, select
):
    expected = select("""SELECT flight_id, delay_departure > 900 FROM current_filed
        WHERE filed_departure >= DATE '2022-01-01' AND delay_departure IS NOT NULL""")
    result = collect_sorted(estimates.predict_late_departure(spark, tables))
    assert [row[:2] for row in result] == sort_rows(expected)
    assert all(0 <= row[2] <= 1 for row in result)


def test_predicts_known_segment_for_every_non_training_flight(spark, tables, select):
    flights_by_split = group_by_key(
        select(
            """SELECT (market_segment IS NOT NULL AND filed_departure < DATE '2022-01-01') IS TRUE,
                flight_id, market_segment
            FROM current_filed"""
        )
    )
    result = collect_sorted(estimates.predict_market_segment(spark, tables))
    assert [row[:2] for row in result] == sort_rows(flights_by_split[False])
    assert {row[2] for row in result} <= (
        {segment for _, segment in flights_by_split[True]} or {None}
    )


def test_traffic_losses_account_for_every_lockdown_flight(spark, tables, select):
    observed = select(f"""SELECT lockdowns.lockdown_name, origin, destination, count(*)
        FROM ({traffic_sql.LOCKDOWN_LABEL_WHOLE_DAYS}) JOIN lockdowns
            ON firstseen >= starts AND firstseen < least(ends, '{date(2022, 12, 1)}')
        GROUP BY ALL""")
    result = collect_sorted(estimates.counterfactual_traffic_loss(spark, tables))
    assert [(*row[:3], row[4]) for row in result if row[4]] == sort_rows(observed)
    for *_, actual, expected, lost, _ in result:
        assert expected >= 0 and lost == pytest.approx(expected - actual)
