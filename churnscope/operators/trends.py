"""Rolling usage per customer and day: logins, events and distinct users in the last days, and their change.

Events and logins of a window are sums over the days in it. Distinct users cannot be summed, as someone active on
several days counts once. Instead every user's active days become stretches of days on which a window that ends
there would hold the user: a stretch opens with an active day and closes when the window has moved past the last
one. The number of open stretches is the number of distinct users, so adding up where stretches open and close
gives the exact count for every day, and no event is repeated for the days of a window.

Shuffled events are small but take up a hundred times the space while they are counted and sorted. So the number of
tasks follows from the number of events, and a larger table gives more tasks, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.sources.events import delivered_events

c = F.col

EVENTS_PER_TASK = 200_000


def user_days(events: DataFrame, tasks: int) -> DataFrame:
    """``customer_id, user_id, day, events, logins`` with replayed copies once; ``day`` counts from 1970-01-01.

    All steps up to the stretches of a user work within the user, so one shuffle of the events serves them all.
    """
    slim = events.select("customer_id", "user_id", F.unix_date("event_date").alias("day"), "event_id", (c("event_type") == "login").alias("login"))
    return (
        slim.repartition(tasks, "customer_id", "user_id").distinct()
        .groupBy("customer_id", "user_id", "day")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("login").alias("logins"))
    )


def usage_trends(events: DataFrame, windows: tuple[int, ...] = (7, 30), events_per_task: int = EVENTS_PER_TASK) -> DataFrame:
    """One row per customer and day with events; for each window of N days, that day included:
    ``logins_Nd, events_Nd, users_Nd`` and their difference to the N days before."""
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // events_per_task + 1)
    by_user = Window.partitionBy("customer_id", "user_id").orderBy("day")
    active = user_days(events, tasks).withColumns({"before": F.lag("day").over(by_user), "after": F.lead("day").over(by_user)})

    def step(day: Column, counts: bool | Column = False, **users: int) -> Column:
        names = [f"{kind}{n}" for n in windows for kind in ("users", "earlier")]
        return F.struct(
            day.alias("day"),
            *[F.when(F.lit(counts), c(n)).otherwise(0).alias(n) for n in ("events", "logins")],
            *[F.lit(users.get(n, 0)).alias(n) for n in names],
        )

    steps = [step(c("day"), counts=True)]
    for n in windows:
        opens = c("before").isNull() | (c("before") + n <= c("day"))
        closes = c("after").isNull() | (c("day") + n <= c("after"))
        for name, later in ((f"users{n}", 0), (f"earlier{n}", n)):  # the window before sees the same steps N days later
            steps.append(F.when(opens, step(c("day") + later, **{name: 1})))
            steps.append(F.when(closes, step(c("day") + n + later, **{name: -1})))
    by_day = active.select("customer_id", F.inline(F.array_compact(F.array(*steps))))
    # by day first, so that the events of a very large customer do not meet in one task
    by_day = by_day.repartition(tasks, "customer_id", "day").groupBy("customer_id", "day").agg(*[F.sum(n).alias(n) for n in by_day.columns[2:]])
    by_day = by_day.repartition(tasks, "customer_id")

    by_customer = Window.partitionBy("customer_id").orderBy("day")
    found = {}
    for n in windows:
        last, before = by_customer.rangeBetween(1 - n, 0), by_customer.rangeBetween(1 - 2 * n, -n)
        for name in ("logins", "events"):
            found[f"{name}_{n}d"] = F.sum(name).over(last)
            found[f"{name}_{n}d_change"] = F.sum(name).over(last) - F.coalesce(F.sum(name).over(before), F.lit(0))
        now, then = (F.sum(f"{kind}{n}").over(by_customer) for kind in ("users", "earlier"))
        found |= {f"users_{n}d": now, f"users_{n}d_change": now - then}
    rows = by_day.select("customer_id", F.date_from_unix_date("day").alias("event_date"), c("events").alias("_events"), *[v.alias(n) for n, v in found.items()])
    return rows.where("_events > 0").drop("_events")


def usage_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_trends(delivered_events(spark, data_dir))


def _window_sql(n: int) -> str:
    last, before = f"day > event_date - {n}", f"day <= event_date - {n} AND day > event_date - {2 * n}"
    parts = []
    for name, count, only in (("logins", "COUNT(*)", "login AND "), ("events", "COUNT(*)", ""), ("users", "COUNT(DISTINCT user_id)", "")):
        now = f"{count} FILTER (WHERE {only}{last})"
        parts += [f"{now} AS {name}_{n}d", f"{now} - {count} FILTER (WHERE {only}{before}) AS {name}_{n}d_change"]
    return ", ".join(parts)


# Every window counted by itself.
USAGE_TREND_FEATURES_SQL = f"""
WITH e AS (
  SELECT DISTINCT event_id, upper(trim(customer_id)) AS customer_id, user_id, lower(trim(event_type)) = 'login' AS login,
         CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM usage_events WHERE customer_id IS NOT NULL
),
k AS (SELECT DISTINCT customer_id, day AS event_date FROM e)
SELECT k.customer_id, event_date, {_window_sql(7)}, {_window_sql(30)}
FROM k JOIN e ON e.customer_id = k.customer_id AND day <= event_date AND day > event_date - 60
GROUP BY k.customer_id, event_date
"""
