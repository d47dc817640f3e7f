"""Demand and revenue over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    Period,
    minute_number,
    minute_start,
)
from meterhouse.functions.columns import case_when, named, inline_records, union_all
from meterhouse.functions.money import as_money, cents, mean, money_sum, ratio
from meterhouse.model import PICKUP_TIME, PICKUP_ZONE
from meterhouse.star import (
    PICKUP_DATE,
    SUMMED_TRIPS_AND_REVENUE,
    TRIPS_AND_REVENUE,
    StarSchema,
)

_PICKUP_MINUTE = f"{minute_number('fecha_completa')} AS minute_no"


def demand_by_hour_weekday(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return trip count, mean duration and revenue per pickup weekday (Monday is 1) and hour."""
    return (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: ["dia_semana", "hora"]})
        .groupBy("dia_semana", "hora")
        .agg(
            *named(
                trips="count(*)",
                mean_duration=mean("duracion_minutos"),
                revenue=money_sum("monto_total_usd"),
            )
        )
    )


def time_rollup(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Aggregate trips and revenue by pickup hour, then roll up to day, month, year and grand total."""
    levels = {"year": "anio", "month": "mes", "day": "dia", "hour": "hora"}
    time_columns = list(levels.values())
    grain = case_when(
        {name: f"grouping({column}) = 0" for name, column in reversed(levels.items())},
        "all",
    )
    return (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: time_columns})
        .groupBy(*time_columns)
        .agg(*named(**TRIPS_AND_REVENUE))
        .rollup(*time_columns)
        .agg(*named(grain=grain, **SUMMED_TRIPS_AND_REVENUE))
        .select("grain", *time_columns, "trips", "revenue")
    )


def daily_revenue_trend(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return daily revenue with its seven-day moving average, month-to-date total and week-over-week change.

    Days with no trips are zero-filled. Window functions run over daily aggregates, never individual trips.
    """
    daily_totals = (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: [PICKUP_DATE]})
        .groupBy("pickup_date")
        .agg(*named(**TRIPS_AND_REVENUE))
    )
    gap_end_date = (
        "coalesce(lead(pickup_date) OVER (ORDER BY pickup_date) - 1, pickup_date)"
    )
    gap_filled = (
        daily_totals.selectExpr("*", f"sequence(pickup_date, {gap_end_date}) AS dates")
        .selectExpr(
            "trips", "revenue", "posexplode(dates) AS (days_later, pickup_date)"
        )
        .selectExpr(
            "pickup_date",
            *(
                f"IF(days_later = 0, {metric}, 0) AS {metric}"
                for metric in TRIPS_AND_REVENUE
            ),
        )
    )
    window_7d = "OVER (ORDER BY pickup_date ROWS 6 PRECEDING)"
    return gap_filled.select(
        "*",
        *named(
            mean_7d=f"IF(count(*) {window_7d} = 7, {ratio(f'sum(revenue) {window_7d}', '7')}, NULL)",
            month_to_date=as_money(
                "sum(revenue) OVER (PARTITION BY trunc(pickup_date, 'month') ORDER BY pickup_date)"
            ),
            week_change=as_money(
                "revenue - lag(revenue, 7) OVER (ORDER BY pickup_date)"
            ),
        ),
    )


def zone_monthly_growth(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return each pickup zone's monthly trip count, growth ratio and rank, including months with no trips."""
    month_expr = "trunc(CAST(fecha_completa AS DATE), 'month') AS month"
    zone_history = (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: [month_expr], PICKUP_ZONE: ["location_id"]})
        .groupBy("location_id", "month")
        .agg(*named(**TRIPS_AND_REVENUE))
        .groupBy("location_id")
        .agg(
            *named(
                first_month="min(month)",
                last_month="max(month)",
                by_month="map_from_entries(collect_list(struct(month, struct(trips, revenue))))",
            )
        )
    )
    month_metrics = "try_element_at(by_month, month)"
    all_months = (
        "sequence(min(first_month) OVER (), max(last_month) OVER (), INTERVAL 1 MONTH)"
    )
    return (
        zone_history.selectExpr("*", f"{all_months} AS months")
        .selectExpr("location_id", "by_month", "explode(months) AS month")
        .select(
            "location_id",
            *named(
                anio_mes="date_format(month, 'yyyy-MM')",
                trips=f"coalesce({month_metrics}.trips, 0)",
                revenue=f"coalesce({month_metrics}.revenue, 0.00)",
            ),
        )
        .select(
            "*",
            *named(
                growth_ratio=ratio(
                    "trips",
                    "lag(trips) OVER (PARTITION BY location_id ORDER BY anio_mes)",
                ),
                place="rank() OVER (PARTITION BY anio_mes ORDER BY trips DESC)",
            ),
        )
    )


def trips_in_progress(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return peak concurrent trips, the time of the peak and total trip minutes per hour, for fleet sizing.

    Uses a sweep line: each trip emits +1 at its first minute and -1 after its last, regardless of
    duration. The running sum of these deltas is partitioned by day and starts from the cumulative
    net change of all earlier days.
    """
    events = [
        {"minute": "minute_no", "change": "1L"},
        {"minute": "minute_no + duracion_minutos", "change": "-1L"},
    ]
    day_no = f"floor(minute / {MINUTES_PER_DAY})"
    deltas = (
        StarSchema(spark, folder, period)
        .trips({PICKUP_TIME: [_PICKUP_MINUTE]})
        .filter("duracion_minutos > 0")
        .selectExpr(inline_records(events))
        .groupBy("minute")
        .agg(*named(change="sum(change)"))
    )
    daily_totals = (
        deltas.groupBy(*named(day_no=day_no))
        .agg(*named(net="sum(change)"))
        .select(
            "*",
            *named(
                closing="sum(net) OVER (ORDER BY day_no)",
                next_day="lead(day_no) OVER (ORDER BY day_no)",
            ),
        )
    )
    day_start_counts = daily_totals.selectExpr(
        "net",
        "closing",
        "posexplode(sequence(day_no, IF(closing > 0, next_day - 1, day_no))) AS (days_later, day_no)",
    ).select("day_no", *named(opening="IF(days_later = 0, closing - net, closing)"))
    hour_boundaries = (
        day_start_counts.repartition("day_no")
        .selectExpr(
            "*",
            f"explode(sequence(0, {MINUTES_PER_DAY - 1}, {MINUTES_PER_HOUR})) AS of_day",
        )
        .select(
            *named(
                minute=f"day_no * {MINUTES_PER_DAY} + of_day",
                change="IF(of_day = 0, opening, 0)",
            )
        )
    )
    day_window = f"OVER (PARTITION BY {day_no} ORDER BY minute)"
    intervals = union_all([deltas, hour_boundaries]).select(
        "minute",
        *named(
            level=f"sum(change) {day_window}",
            length=f"coalesce(lead(minute) {day_window}, ({day_no} + 1) * {MINUTES_PER_DAY}) - minute",
        ),
    )
    return (
        intervals.filter("level > 0")
        .groupBy(
            *named(
                hour_start=minute_start(f"minute - pmod(minute, {MINUTES_PER_HOUR})")
            )
        )
        .agg(
            *named(
                peak_trips="max(level)",
                peak_minute=minute_start("max_by(minute, struct(level, -minute))"),
                trip_minutes="sum(level * length)",
            )
        )
    )


def zone_peak_hour(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Find each pickup zone's busiest 60-minute sliding window, breaking ties by earliest start.

    A window total is the difference of two running sums over per-minute counts, partitioned by zone and day.
    Each day's first hour is replicated into the previous day's partition to cover windows that cross midnight.
    """
    star = StarSchema(spark, folder, period)
    lookahead = MINUTES_PER_HOUR - 1
    pickup_day = f"floor(minute_no / {MINUTES_PER_DAY})"

    def sum_over_window(metric: str) -> str:
        window_template = "OVER (PARTITION BY location_id, day_no ORDER BY minute_no RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
        through_end = window_template.format(f"{lookahead} FOLLOWING")
        before_start = window_template.format("1 PRECEDING")
        return (
            f"sum({metric}) {through_end} - coalesce(sum({metric}) {before_start}, 0)"
        )

    return (
        star.trips({PICKUP_TIME: [_PICKUP_MINUTE], PICKUP_ZONE: ["location_id"]})
        .groupBy("location_id", "minute_no")
        .agg(*named(trips="count(*)", cents=f"sum({cents('monto_total_usd')})"))
        .selectExpr(
            "*",
            f"explode(sequence(floor((minute_no - {lookahead}) / {MINUTES_PER_DAY}), {pickup_day})) AS day_no",
        )
        .select(
            "*",
            *named(
                span_trips=sum_over_window("trips"), span_cents=sum_over_window("cents")
            ),
        )
        .filter(f"day_no = {pickup_day}")
        .groupBy("location_id")
        .agg(
            *named(best="max(struct(span_trips, -minute_no AS earliness, span_cents))")
        )
        .select(
            "location_id",
            *named(
                span_start=minute_start("-best.earliness"),
                trips="best.span_trips",
                revenue=as_money("best.span_cents * 0.01"),
            ),
        )
    )
