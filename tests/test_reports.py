"""Test reports that cannot be verified with a single SQL query, and reports where row order matters."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from meterhouse.analytics.ad_hoc import EXAMPLE_STATEMENT, star_ad_hoc_sql
from meterhouse.analytics.estimates import (
    QUANTILE_MEASURES,
    QUANTILES,
    approx_distinct_routes,
    approx_measure_quantiles,
    stratified_trip_sample,
)
from meterhouse.analytics.network import zone_fastest_paths, zone_flow_rank
from meterhouse.analytics.revenue import vendor_summary
from meterhouse.analytics.timeline import zone_peak_hour
from meterhouse.model import FACTS, REJECTS
from tests.support import (
    query_duckdb,
    assert_same_rows,
    parse_time,
    fact,
    collect_map,
    collect_records,
)

DATED_FACTS = "fact_trips JOIN dim_tiempo ON tiempo_id = tiempo_recogida_id"


def test_vendor_summary_sorts_by_trip_count_and_rounds_half_away_from_zero(
    spark, make_warehouse
):
    totals = [
        (101, "1.00"),
        (101, "1.01"),
        (102, "-1.00"),
        (102, "-1.01"),
        (102, "-1.00"),
        (102, "-1.01"),
    ]
    rows = [
        fact(n, proveedor_id=vendor, monto_total_usd=total)
        for n, (vendor, total) in enumerate(totals)
    ]
    summary = vendor_summary(spark, make_warehouse(fact_trips=rows).folder).collect()
    assert list(map(tuple, summary)) == [
        ("Fleet 2", 4, Decimal("-1.01")),
        ("Fleet 1", 2, Decimal("1.01")),
    ]


def test_vendor_grouping_ignores_case_and_accents_but_not_whitespace_type(
    spark, make_warehouse
):
    names = ["Taxi Sur", "TAXÍ SUR", "Taxi\u00a0Sur", "Taxi\u2003Sur"]
    vendors = [
        {"proveedor_id": key, "vendor_id": key, "proveedor_nombre": name}
        for key, name in enumerate(names)
    ]
    warehouse = make_warehouse(
        dim_proveedor=vendors,
        fact_trips=[fact(key, proveedor_id=key) for key in range(4)],
    )
    trip_counts = collect_map(
        vendor_summary(spark, warehouse.folder), "proveedor_nombre", "total_viajes"
    )
    assert trip_counts == {"TAXÍ SUR": 2, "Taxi\u00a0Sur": 1, "Taxi\u2003Sur": 1}


def test_peak_hour_can_span_midnight(spark, make_warehouse):
    pickups = [
        "12:00",
        "12:30",
        "13:00",
        "23:59",
        "2019-03-10 00:10",
        "2019-03-10 00:58",
        "2019-03-10 01:10",
    ]
    warehouse = make_warehouse(
        fact_trips=[fact(n, pickup) for n, pickup in enumerate(pickups)]
    )
    (peak,) = zone_peak_hour(spark, warehouse.folder).collect()
    assert tuple(peak) == (1, parse_time("23:59"), 3, Decimal("53.40"))


def test_ad_hoc_sql_matches_duckdb(spark, sample_folder):
    assert_same_rows(
        star_ad_hoc_sql(spark, sample_folder).toArrow(),
        query_duckdb(sample_folder, EXAMPLE_STATEMENT),
    )


def test_ad_hoc_sql_is_isolated_between_warehouses(spark, make_warehouse):
    warehouse = make_warehouse()
    query = "SELECT * FROM rejected_trips"
    warehouse.append(REJECTS, spark.sql("SELECT 1 AS stage_id"))
    assert star_ad_hoc_sql(spark, warehouse.folder, query).count() == 1
    with pytest.raises(AnalysisException, match="rejected_trips"):
        star_ad_hoc_sql(spark, make_warehouse().folder, query)


def test_fastest_paths_sum_median_durations_of_frequent_routes(spark, make_warehouse):
    route_minutes = {
        (1, 2): [2, 4, 9, 90],
        (2, 3): [5, 5, 5],
        (1, 3): [20, 30, 40],
        (3, 1): [1, 1, 0],
        (3, 9): [1, 1, 1],
    }
    trips = [
        (route, duration)
        for route, durations in route_minutes.items()
        for duration in durations
    ]
    rows = [
        fact(n, "10:00", *route, duracion_minutos=duration)
        for n, (route, duration) in enumerate(trips)
    ]
    paths = zone_fastest_paths(spark, make_warehouse(fact_trips=rows).folder).collect()
    assert sorted(map(tuple, paths)) == [(1, 2, 4, 1), (1, 3, 9, 2), (2, 3, 5, 1)]


def test_flow_rank_includes_unused_zones_and_ignores_unknown_zones(
    spark, make_warehouse
):
    warehouse = make_warehouse(
        fact_trips=[fact(1, origin=1, destination=2), fact(2, origin=1, destination=9)]
    )
    scores = collect_map(
        zone_flow_rank(spark, warehouse.folder), "location_id", "score"
    )
    assert scores == pytest.approx({1: 1 / 3.85, 2: 1.85 / 3.85, 3: 1 / 3.85}, rel=1e-4)


def test_approx_quantiles_are_within_rank_error_bound(spark, larger_folder):
    sorted_aggs = ", ".join(
        f"list_sort(list({name}::DOUBLE)) AS {name}" for name in QUANTILE_MEASURES
    )
    months = query_duckdb(
        larger_folder, f"SELECT anio_mes, {sorted_aggs} FROM {DATED_FACTS} GROUP BY 1"
    ).to_pylist()
    exact = {
        (month["anio_mes"], name): month[name]
        for month in months
        for name in QUANTILE_MEASURES
    }
    for row in collect_records(approx_measure_quantiles(spark, larger_folder)):
        values = exact.pop((row["anio_mes"], row["measure"]))
        assert row["trips"] == len(values)
        for name, p in QUANTILES.items():
            min_rank = math.floor((p - 0.001) * len(values))
            max_rank = math.ceil((p + 0.001) * len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]
    assert not exact


def test_quartiles_are_robust_to_outliers_and_exclude_undated_trips(
    spark, make_warehouse
):
    totals = ["-999999.99", 0, 10, 10, 20, 30, "999999.99"]
    rows = [fact(n, monto_total_usd=total) for n, total in enumerate(totals)] + [
        fact(9, tiempo_recogida_id=-1)
    ]
    quantiles_df = approx_measure_quantiles(
        spark, make_warehouse(fact_trips=rows).folder
    )
    (row,) = quantiles_df.filter("measure = 'monto_total_usd'").collect()
    assert tuple(row) == ("2019-03", "monto_total_usd", 7, 0, 10, 30, 999999.99)


def test_approx_distinct_routes_stays_accurate_beyond_sketch_size(
    spark, make_warehouse
):
    routes = [
        (origin, destination) for origin in range(250) for destination in range(200)
    ]
    trips = [("10:00", route) for route in routes[:40_000]] + [
        ("2019-03-10 10:00", route) for route in routes[20_000:]
    ]
    warehouse = make_warehouse(
        fact_trips=[fact(n, pickup, *route) for n, (pickup, route) in enumerate(trips)]
    )
    estimates_df = approx_distinct_routes(spark, warehouse.folder)
    daily_counts = {"2019-03-09": 40_000, "2019-03-10": 30_000}
    assert collect_map(estimates_df, "period_label", "trips") == {
        **daily_counts,
        "2019-03": 70_000,
        "all": 70_000,
    }
    exact = {**daily_counts, "2019-03": 50_000, "all": 50_000}
    assert collect_map(estimates_df, "period_label", "routes") == pytest.approx(
        exact, rel=0.03
    )


def test_stratified_sample_selects_lowest_hashes_per_zone_in_any_row_order(
    spark, make_warehouse, as_if_huge
):
    stratum_sizes = {1: 30_001, 2: 100, 3: 101, 9: 1}
    zones = [zone for zone, size in stratum_sizes.items() for _ in range(size)]
    rows = [fact(n, origin=zone) for n, zone in enumerate(zones)]
    random.Random(3).shuffle(rows)
    warehouse = make_warehouse(fact_trips=rows)
    hashes = collect_map(
        warehouse.read(FACTS).selectExpr("viaje_id", "xxhash64(0L, viaje_id) AS t"),
        "viaje_id",
        "t",
    )
    expected, zone_counts = {}, Counter()
    for n in sorted(hashes, key=hashes.get):
        sample_size = math.ceil(stratum_sizes[zones[n]] / 100)
        zone_counts[zones[n]] += 1
        if zone_counts[zones[n]] <= sample_size:
            expected[n] = stratum_sizes[zones[n]] / sample_size

    weights = collect_map(
        stratified_trip_sample(spark, warehouse.folder), "viaje_id", "weight"
    )

    assert weights == expected
    lower_half_share = sum(
        weight for n, weight in weights.items() if n < len(rows) / 2
    ) / len(rows)
    assert abs(lower_half_share - 0.5) < 2 / math.sqrt(len(weights))
