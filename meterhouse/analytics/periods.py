"""Period-over-period and holiday versus non-holiday comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.clock import Period, wall_time
from meterhouse.functions.columns import named, inline_records, union_all
from meterhouse.functions.money import as_money, money_sum, ratio
from meterhouse.model import CALENDAR, PAYMENT, PICKUP_TIME, PICKUP_ZONE, RATE, VENDOR
from meterhouse.star import PICKUP_DATE, TRIPS_AND_REVENUE, StarSchema

BREAKDOWNS = (VENDOR, PAYMENT, RATE, PICKUP_ZONE)


def pickup_period_report(
    spark: SparkSession,
    folder: str,
    period: Period = Period(date(2018, 12, 1), date(2019, 1, 1)),
) -> DataFrame:
    """Compare trips and revenue with the prior period of equal length, overall and by each of ``BREAKDOWNS``.

    Facts with an unmatched dimension key are grouped under a null code. Only the two periods' date partitions are read.
    """
    star = StarSchema(spark, folder, Period(period.previous.start, period.end))
    totals = (
        star.trips(
            {PICKUP_TIME: [f"fecha_completa < {wall_time(period.start)} AS is_prior"]}
        )
        .groupBy("is_prior", *(role.key for role in BREAKDOWNS))
        .agg(*named(**TRIPS_AND_REVENUE))
    )
    labels = {
        role: [f"{role.dimension.natural_key} AS {role.name}"] for role in BREAKDOWNS
    }
    code_exprs = {
        "all": "CAST(NULL AS BIGINT)",
        **{role.name: role.name for role in BREAKDOWNS},
    }
    breakdowns = inline_records(
        {"breakdown": f"'{name}'", "code": code} for name, code in code_exprs.items()
    )
    unpivoted = star.label(totals, labels, keep_unknown=True).selectExpr(
        breakdowns, "is_prior", "trips", "revenue"
    )
    metrics = named(
        trips="sum(IF(NOT is_prior, trips, 0))",
        revenue=money_sum("revenue", where="NOT is_prior"),
        prior_trips="sum(IF(is_prior, trips, 0))",
        prior_revenue=money_sum("revenue", where="is_prior"),
    )
    changes = named(
        revenue_change=as_money("revenue - prior_revenue"),
        trips_ratio=ratio("trips", "prior_trips"),
    )
    default_total_row = spark.sql("SELECT 'all' AS breakdown")
    return (
        union_all([unpivoted, default_total_row])
        .groupBy("breakdown", "code")
        .agg(*metrics)
        .select("*", *changes)
    )


def holiday_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each flagged holiday's trips and revenue with the mean of same-weekday non-holidays that had trips."""
    star = StarSchema(spark, folder)
    calendar_minutes = star.table(CALENDAR).selectExpr(
        PICKUP_DATE, "tiempo_id", "es_feriado", "nombre_feriado"
    )
    daily_totals = (
        union_all(
            [
                calendar_minutes,
                star.trips({PICKUP_TIME: [PICKUP_DATE]}).select(
                    "pickup_date", "monto_total_usd"
                ),
            ]
        )
        .groupBy("pickup_date")
        .agg(
            *named(
                is_holiday="any(es_feriado <=> 1)",
                nombre_feriado="min(nombre_feriado)",
                minutes="count(tiempo_id)",
                trips="count_if(tiempo_id IS NULL)",
                revenue=money_sum("monto_total_usd"),
            )
        )
    )

    def sum_over_baseline_days(metric: str) -> str:
        return f"sum(IF(is_holiday OR trips = 0, 0, {metric})) OVER (PARTITION BY weekday(pickup_date))"

    baseline_day_count = sum_over_baseline_days("1")
    with_baseline = daily_totals.select(
        "*",
        *named(
            like_days=baseline_day_count,
            like_trips=ratio(sum_over_baseline_days("trips"), baseline_day_count),
            like_revenue=ratio(sum_over_baseline_days("revenue"), baseline_day_count),
        ),
    )
    return with_baseline.filter("is_holiday").selectExpr(
        "pickup_date AS holiday_date",
        "* EXCEPT (pickup_date, is_holiday)",
        f"{ratio('trips', 'like_trips')} AS demand_ratio",
    )
