"""Rule-based churn and upsell scores and everything evaluated on them.

The churn score is 100 x the capped rule propensity; the upsell score is 100 x points / 6. Both are
column expressions, so scoring is a projection. Evaluation (AUC, ROC, report, histogram, quadrants)
reduces the scored customers to a few aggregated rows; see :mod:`churnscope.functions.evaluation`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT, Params
from churnscope.functions import evaluation as ev
from churnscope.functions.rules import (
    PLAN_BASE_PROPENSITY,
    PROPENSITY_CAP,
    QUADRANTS,
    active_lower_plan,
    churn_propensity,
    churn_propensity_exact,
    mrr,
    quadrant,
    upsell_points,
    upsell_rule_flag,
)
from churnscope.sources.snapshot import CUSTOMERS_SQL

c = F.col


def rule_churn_score() -> Column:
    """100 x capped rule propensity (exact, then double)."""
    return (churn_propensity_exact() * F.lit(100)).cast("double")


def rule_upsell_score() -> Column:
    """100 x upsell points / 6."""
    return F.lit(100.0) * upsell_points() / F.lit(6.0)


def with_rule_scores(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Add churn_score, upsell_score and the upsell population flag ``eligible``."""
    return (
        s.withColumn("churn_score", rule_churn_score())
        .withColumn("upsell_score", rule_upsell_score())
        .withColumn("eligible", active_lower_plan(params.top_plan))
    )


# The propensity rule in SQL, with the same decimal literals as the column expression.
PROPENSITY_SQL = (
    "LEAST(CASE plan "
    + " ".join(f"WHEN '{p}' THEN {v}" for p, v in PLAN_BASE_PROPENSITY.items())
    + " END"
    + " * CASE WHEN apps_used = 1 THEN 1.5 WHEN apps_used >= 5 THEN 0.5 ELSE 1.0 END"
    + " * CASE WHEN monthly_logins < 5 THEN 1.4 WHEN monthly_logins > 25 THEN 0.6 ELSE 1.0 END"
    + " * CASE WHEN support_tickets > 3 THEN 1.2 ELSE 1.0 END"
    + " * CASE WHEN tenure_months BETWEEN 2 AND 5 THEN 1.3 ELSE 1.0 END"
    + f", {PROPENSITY_CAP})"
)
POINTS_SQL = (
    "(CASE WHEN apps_used >= 4 THEN 2 ELSE 0 END + CASE WHEN monthly_logins >= 15 THEN 2 ELSE 0 END"
    " + CASE WHEN seats >= 10 THEN 1 ELSE 0 END + CASE WHEN tenure_months >= 6 THEN 1 ELSE 0 END)"
)
SCORED_SQL = f"""
SELECT *, CAST({PROPENSITY_SQL} * 100 AS DOUBLE) AS churn_score,
       100.0 * {POINTS_SQL} / 6.0 AS upsell_score,
       COALESCE(churned = 0 AND plan != 'Suite', false) AS eligible
FROM ({CUSTOMERS_SQL})
"""


def churn_propensity_report(s: DataFrame) -> DataFrame:
    """(customer_id, plan, propensity) per customer."""
    return s.select("customer_id", "plan", churn_propensity().alias("propensity"))


CHURN_PROPENSITY_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT customer_id, plan, CAST({PROPENSITY_SQL} AS DOUBLE) AS propensity FROM s
"""


def upsell_points_report(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(customer_id, points, rule_flag, stored_flag) per customer."""
    points = upsell_points()
    return s.select(
        "customer_id",
        points.alias("points"),
        upsell_rule_flag(points, params.top_plan).alias("rule_flag"),
        c("upsell_flag").alias("stored_flag"),
    )


UPSELL_POINTS_SQL = f"""
WITH s AS ({CUSTOMERS_SQL})
SELECT customer_id, CAST({POINTS_SQL} AS INTEGER) AS points,
       CAST(CASE WHEN plan = 'Suite' OR churned = 1 THEN 0 WHEN {POINTS_SQL} >= 4 THEN 1 ELSE 0 END AS INTEGER) AS rule_flag,
       upsell_flag AS stored_flag
FROM s
"""


def _score_populations(scored: DataFrame) -> DataFrame:
    """(model, score, label): churn score over everyone, upsell score over the upsell population."""
    churn = scored.select(F.lit("churn").alias("model"), c("churn_score").alias("score"), c("churned").alias("label"))
    upsell = scored.filter(c("eligible")).select(
        F.lit("upsell").alias("model"), c("upsell_score").alias("score"), c("upsell_flag").alias("label")
    )
    return churn.unionByName(upsell)


def rule_score_auc(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """AUC of the rule churn score vs churned and of the rule upsell score vs the stored upsell flag."""
    pops = _score_populations(with_rule_scores(s, params))
    return ev.auc_from_counts(ev.score_counts(pops, "score", "label", ["model"]), ["model"], top=100).orderBy("model")


RULE_SCORE_AUC_SQL = f"""
WITH sc AS ({SCORED_SQL}),
p AS (
  SELECT 'churn' AS model, churn_score AS score, churned AS label FROM sc
  UNION ALL SELECT 'upsell', upsell_score, upsell_flag FROM sc WHERE eligible
),
r AS (
  SELECT model, label,
         RANK() OVER (PARTITION BY model ORDER BY score) + (COUNT(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS avg_rank
  FROM p
)
SELECT model, COUNT(*) FILTER (WHERE label = 1) AS positives, COUNT(*) FILTER (WHERE label = 0) AS negatives,
       (SUM(avg_rank) FILTER (WHERE label = 1)
         - COUNT(*) FILTER (WHERE label = 1) * (COUNT(*) FILTER (WHERE label = 1) + 1) / 2.0)
       / NULLIF(COUNT(*) FILTER (WHERE label = 1) * COUNT(*) FILTER (WHERE label = 0), 0) AS auc
FROM r GROUP BY model
"""


def rule_score_roc(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """ROC points (model, threshold, fpr, tpr) of both rule scores."""
    pops = _score_populations(with_rule_scores(s, params))
    return ev.roc_points(ev.score_counts(pops, "score", "label", ["model"]), ["model"], top=100).orderBy(
        "model", c("threshold").desc_nulls_first()
    )


RULE_SCORE_ROC_SQL = f"""
WITH sc AS ({SCORED_SQL}),
p AS (
  SELECT 'churn' AS model, churn_score AS score, churned AS label FROM sc
  UNION ALL SELECT 'upsell', upsell_score, upsell_flag FROM sc WHERE eligible
),
t AS (SELECT model, COUNT(*) FILTER (WHERE label = 1) AS np, COUNT(*) FILTER (WHERE label = 0) AS nn FROM p GROUP BY model),
d AS (SELECT DISTINCT model, score FROM p)
SELECT d.model, d.score AS threshold,
       (SELECT COUNT(*) FROM p WHERE p.model = d.model AND p.label = 0 AND p.score >= d.score) / NULLIF(t.nn, 0)::DOUBLE AS fpr,
       (SELECT COUNT(*) FROM p WHERE p.model = d.model AND p.label = 1 AND p.score >= d.score) / NULLIF(t.np, 0)::DOUBLE AS tpr
FROM d JOIN t USING (model)
UNION ALL SELECT model, NULL, 0.0, 0.0 FROM t
"""


def rule_classification_report(s: DataFrame) -> DataFrame:
    """Classification report of predicting churn when the rule propensity is at least 0.5."""
    predicted = s.select("churned", (churn_propensity() >= 0.5).cast("int").alias("predicted"))
    return ev.classification_report(predicted, "churned", "predicted")


RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({CUSTOMERS_SQL}),
m AS (SELECT churned AS y, CASE WHEN {PROPENSITY_SQL} >= 0.5 THEN 1 ELSE 0 END AS p FROM s),
k AS (SELECT COUNT(*) FILTER (WHERE y = 1 AND p = 1) AS tp, COUNT(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             COUNT(*) FILTER (WHERE y = 1 AND p = 0) AS fn, COUNT(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM m),
r AS (
  SELECT *, COALESCE(tp / NULLIF(tp + fp, 0)::DOUBLE, 0) AS p1, COALESCE(tp / NULLIF(tp + fn, 0)::DOUBLE, 0) AS r1,
            COALESCE(tn / NULLIF(tn + fn, 0)::DOUBLE, 0) AS p0, COALESCE(tn / NULLIF(tn + fp, 0)::DOUBLE, 0) AS r0
  FROM k
),
f AS (SELECT *, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0,
             tp + fn AS s1, tn + fp AS s0 FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, COALESCE((tp + tn) / NULLIF(s0 + s1, 0)::DOUBLE, 0), s0 + s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', COALESCE((p0 * s0 + p1 * s1) / NULLIF(s0 + s1, 0), 0),
                 COALESCE((r0 * s0 + r1 * s1) / NULLIF(s0 + s1, 0), 0),
                 COALESCE((f0 * s0 + f1 * s1) / NULLIF(s0 + s1, 0), 0), s0 + s1 FROM f
"""


def score_histogram(s: DataFrame, bins: int = 30) -> DataFrame:
    """Density histogram of the rule churn score in ``bins`` equal-width bins per churned class."""
    return ev.density_histogram(s.select("churned", rule_churn_score().alias("churn_score")), "churn_score", "churned", bins)


SCORE_HISTOGRAM_SQL = f"""
WITH sc AS ({SCORED_SQL}),
st AS (
  SELECT churned, COUNT(*) AS n,
         CASE WHEN MIN(churn_score) = MAX(churn_score) THEN MIN(churn_score) - 0.5 ELSE MIN(churn_score) END AS lo,
         CASE WHEN MIN(churn_score) = MAX(churn_score) THEN MAX(churn_score) + 0.5 ELSE MAX(churn_score) END AS hi
  FROM sc GROUP BY churned
),
w AS (SELECT *, (hi - lo) / 30.0 AS width FROM st),
b AS (
  SELECT sc.churned, CAST(LEAST(FLOOR((sc.churn_score - w.lo) / w.width), 29) AS INTEGER) AS bin, COUNT(*) AS cnt
  FROM sc JOIN w USING (churned) GROUP BY 1, 2
),
g AS (SELECT w.*, CAST(unnest(range(30)) AS INTEGER) AS bin FROM w)
SELECT g.churned, g.bin, g.lo + g.bin * g.width AS bin_start, g.lo + (g.bin + 1) * g.width AS bin_end,
       COALESCE(b.cnt, 0) AS count, COALESCE(b.cnt, 0) / (g.n * g.width) AS density
FROM g LEFT JOIN b USING (churned, bin)
"""


def quadrant_counts_of(scored: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Customers per quadrant (all four, zeros included) among the active lower-plan customers of ``scored``."""
    q = quadrant(c("churn_score"), c("upsell_score"), params.risk_score, params.quadrant_upsell_score)
    counts = scored.filter(active_lower_plan(params.top_plan)).agg(
        *[F.count_if(q == name).alias(f"_q{i}") for i, name in enumerate(QUADRANTS)]
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("quadrant"), c(f"_q{i}").alias("customers")) for i, name in enumerate(QUADRANTS)]
    )
    return counts.select(F.inline(rows))


def quadrant_counts(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quadrant counts using the rule scores."""
    return quadrant_counts_of(with_rule_scores(s, params), params)


_QUADRANT_SQL = """CASE WHEN churn_score > 60 AND upsell_score > 50 THEN 'high risk + upsell'
     WHEN churn_score > 60 THEN 'high churn risk' WHEN upsell_score > 50 THEN 'upsell ready' ELSE 'healthy' END"""

QUADRANT_COUNTS_SQL = f"""
WITH sc AS ({SCORED_SQL}),
q AS (SELECT {_QUADRANT_SQL} AS quadrant FROM sc WHERE eligible),
names AS (SELECT * FROM (VALUES ('high risk + upsell'), ('high churn risk'), ('upsell ready'), ('healthy')) v(quadrant))
SELECT names.quadrant, COUNT(q.quadrant) AS customers FROM names LEFT JOIN q USING (quadrant) GROUP BY names.quadrant
"""


def deterministic_sample(s: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """A seeded sample of ``sample_size`` active lower-plan customers with rule scores and quadrant.

    Customers are ranked by an MD5 hash of (seed, customer_id), so the sample depends only on the ids
    and the seed, each customer is equally likely, and the top-k keeps only k rows per task.
    """
    scored = with_rule_scores(s, params).filter(c("eligible"))
    q = quadrant(c("churn_score"), c("upsell_score"), params.risk_score, params.quadrant_upsell_score)
    return (
        scored.select(
            "customer_id", "churn_score", "upsell_score", q.alias("quadrant"),
            ev.stable_hash(c("customer_id"), params.seed).alias("_h"),
        )
        .orderBy("_h", "customer_id")
        .limit(params.sample_size)
        .drop("_h")
    )


DETERMINISTIC_SAMPLE_SQL = f"""
WITH sc AS ({SCORED_SQL})
SELECT customer_id, churn_score, upsell_score, {_QUADRANT_SQL} AS quadrant
FROM sc WHERE eligible
ORDER BY {ev.stable_hash_sql('customer_id', DEFAULT.seed)}, customer_id
LIMIT 500
"""


def impact_of(scored: DataFrame, top_price: Column, params: Params = DEFAULT) -> DataFrame:
    """At-risk customers and MRR, upsell-ready customers, potential and row-sum potential of scored customers."""
    active = c("churned") == 0
    at_risk = F.coalesce(active & (c("churn_score") > params.risk_score), F.lit(False))
    ready = F.coalesce(
        active & (c("plan") != params.top_plan) & (c("upsell_score") > params.impact_upsell_score), F.lit(False)
    )
    figures = scored.agg(
        F.count_if(at_risk).alias("at_risk_customers"),
        F.coalesce(F.sum(F.when(at_risk, mrr())), F.lit(0)).alias("at_risk_mrr"),
        F.count_if(ready).alias("upsell_customers"),
        F.avg(F.when(ready, c("monthly_price"))).alias("_mean_price"),
        F.avg(F.when(ready, c("seats"))).alias("_mean_seats"),
        F.coalesce(F.sum(F.when(ready, (top_price - c("monthly_price")) * c("seats"))), F.lit(0)).alias(
            "upsell_row_sum"
        ),
    )
    potential = F.coalesce(
        c("upsell_customers") * (top_price - c("_mean_price")) * c("_mean_seats"), F.lit(0.0)
    ).cast("double")
    return figures.select(
        "at_risk_customers", "at_risk_mrr", "upsell_customers", potential.alias("upsell_potential"), "upsell_row_sum"
    )


def _eligible_upsell(scored: DataFrame, params: Params) -> DataFrame:
    return scored.withColumn("upsell_score", F.when(c("eligible"), c("upsell_score")).otherwise(F.lit(0.0)))


def impact_summary(s: DataFrame, top_price: Column, params: Params = DEFAULT) -> DataFrame:
    """Business impact from the rule scores (upsell score counts only for the upsell population)."""
    return impact_of(_eligible_upsell(with_rule_scores(s, params), params), top_price, params)


IMPACT_SUMMARY_SQL = f"""
WITH sc AS ({SCORED_SQL}),
top AS (SELECT monthly_price AS tp FROM plan_catalog WHERE plan = 'Suite'),
f AS (
  SELECT COUNT(*) FILTER (WHERE churned = 0 AND churn_score > 60) AS at_risk_customers,
         CAST(COALESCE(SUM(monthly_price * seats) FILTER (WHERE churned = 0 AND churn_score > 60), 0) AS BIGINT) AS at_risk_mrr,
         COUNT(*) FILTER (WHERE eligible AND upsell_score > 60) AS upsell_customers,
         AVG(monthly_price) FILTER (WHERE eligible AND upsell_score > 60) AS mp,
         AVG(seats) FILTER (WHERE eligible AND upsell_score > 60) AS ms,
         CAST(COALESCE(SUM(((SELECT tp FROM top) - monthly_price) * seats) FILTER (WHERE eligible AND upsell_score > 60), 0) AS BIGINT) AS upsell_row_sum
  FROM sc
)
SELECT at_risk_customers, at_risk_mrr, upsell_customers,
       COALESCE(upsell_customers * ((SELECT tp FROM top) - mp) * ms, 0.0)::DOUBLE AS upsell_potential, upsell_row_sum
FROM f
"""


def conversion_scenario(s: DataFrame, top_price: Column, params: Params = DEFAULT) -> DataFrame:
    """New MRR and ARR if each conversion rate of the upsell potential converts."""
    impact = impact_summary(s, top_price, params)
    rates = F.array(*[F.lit(float(r)) for r in params.conversion_rates])
    return (
        impact.select(F.explode(rates).alias("rate"), "upsell_potential")
        .withColumn("new_mrr", c("rate") * c("upsell_potential"))
        .withColumn("new_arr", F.lit(12.0) * c("new_mrr"))
        .orderBy("rate")
    )


CONVERSION_SCENARIO_SQL = f"""
WITH i AS ({IMPACT_SUMMARY_SQL}),
r AS (SELECT * FROM (VALUES (0.01::DOUBLE), (0.05::DOUBLE), (0.10::DOUBLE)) v(rate))
SELECT r.rate, i.upsell_potential, r.rate * i.upsell_potential AS new_mrr, 12.0 * r.rate * i.upsell_potential AS new_arr
FROM r, i
"""
