"""Apps to offer next, from what customers with the same apps use.

How strongly app A leads to app B is the share of A's customers who also use B. The table of these strengths has a
row for every two apps that are used together, so it grows with the number of apps and not with the customers.
Customers who use exactly the same apps get the same offers, so both are worked out once for each set of apps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.sources.events import delivered_events
from churnscope.sources.tables import read_table

c = F.col


def app_sets(events: DataFrame) -> DataFrame:
    """``customer_id, apps``: the apps that a customer has used, in order of their names."""
    return events.where(c("app").isNotNull()).groupBy("customer_id").agg(F.array_sort(F.collect_set("app")).alias("apps"))


def app_strengths(sets: DataFrame) -> DataFrame:
    """``app, other, strength, customers``: share of ``app``'s customers who use ``other``, and all who use ``other``.

    ``sets`` has the columns ``apps`` and ``n``, the number of customers with exactly these apps.
    """
    pairs = sets.select(F.explode("apps").alias("app"), "apps", "n").select("app", F.explode("apps").alias("other"), "n")
    counts = pairs.groupBy("app", "other").agg(F.sum("n").alias("both"))
    alone = F.when(c("app") == c("other"), c("both"))  # an app together with itself counts its customers
    return (
        counts.withColumn("users", F.max(alone).over(Window.partitionBy("app")))
        .withColumn("customers", F.max(alone).over(Window.partitionBy("other")))
        .where(c("app") != c("other"))
        .select("app", "other", (c("both") / c("users")).alias("strength"), "customers")
    )


def next_apps(customers: DataFrame, used: DataFrame, offers: int = 3) -> DataFrame:
    """``customer_id, rank, app, score``: the best apps that each customer doesn't use yet.

    ``used`` holds the app sets of all customers. ``score`` is the largest strength from an app in use. Ties go to
    the app with more customers, then by name. Customers who use no app, or every app that goes with theirs, have
    no row.
    """
    sets = used.groupBy("apps").agg(F.count(F.lit(1)).alias("n"))
    ways = sets.select("apps", F.explode("apps").alias("app")).join(app_strengths(sets), "app").where(~F.array_contains("apps", c("other")))
    scored = ways.groupBy("apps", "other").agg(F.max("strength").alias("score"), F.max("customers").alias("customers"))
    best = Window.partitionBy("apps").orderBy(c("score").desc(), c("customers").desc(), "other")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(c("rank") <= offers)
    own = used.join(customers.select("customer_id").distinct(), "customer_id")
    return own.join(ranked, "apps").select("customer_id", "rank", c("other").alias("app"), "score")


def next_app_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers for every active customer of the snapshot."""
    active = read_table(spark, data_dir, "account_snapshot").where("churned = 0")
    return next_apps(active, app_sets(delivered_events(spark, data_dir)))


NEXT_APP_RECOMMENDATIONS_SQL = """
WITH u AS (SELECT DISTINCT upper(trim(customer_id)) AS customer_id, app FROM usage_events WHERE customer_id IS NOT NULL AND app IS NOT NULL),
n AS (SELECT app, COUNT(*) AS customers FROM u GROUP BY app),
s AS (
  SELECT a.app, b.app AS other, COUNT(*) / max(n.customers) AS strength
  FROM u a JOIN u b USING (customer_id) JOIN n ON n.app = a.app WHERE a.app != b.app GROUP BY a.app, b.app
),
w AS (
  SELECT u.customer_id, s.other AS app, max(s.strength) AS score
  FROM u JOIN s ON s.app = u.app
  WHERE u.customer_id IN (SELECT customer_id FROM account_snapshot WHERE churned = 0)
    AND NOT EXISTS (SELECT 1 FROM u x WHERE x.customer_id = u.customer_id AND x.app = s.other)
  GROUP BY u.customer_id, s.other
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, n.customers DESC, app) AS INTEGER) AS rank, app, score
FROM w JOIN n USING (app)
QUALIFY rank <= 3
"""
