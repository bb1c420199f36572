"""Business rules as column expressions.

Each function returns a ``Column`` built from Spark SQL functions, so every rule runs inside
whole-stage code generation next to the scan; none needs Python at run time. A comparison with a
null input is false, so a null never triggers a rule.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

c = F.col


def mrr(price: str = "monthly_price", seats: str = "seats") -> Column:
    """Monthly recurring revenue of a row: price per seat times seats (null if either is null)."""
    return c(price) * c(seats)


# Right-closed bins over apps used: (lower, upper, label); 0 < apps <= 30 is covered.
APPS_BINS = [(0, 1, "1 app"), (1, 2, "2 apps"), (2, 4, "3–4 apps"), (4, 8, "5–8 apps"), (8, 30, "9+ apps")]
# Right-closed bins over tenure months; 0 < tenure <= 100 is covered.
TENURE_BINS = [(0, 3, "0–3 mo"), (3, 6, "3–6 mo"), (6, 12, "6–12 mo"), (12, 24, "12–24 mo"), (24, 100, "24+ mo")]


def right_closed_bin(col: Column, bins: list[tuple[int, int, str]]) -> tuple[Column, Column]:
    """(bin index, label) of ``col`` over bins closed on the right; null outside every bin."""
    index = None
    label = None
    for i, (lo, hi, name) in enumerate(bins):
        cond = (col > lo) & (col <= hi)
        index = F.when(cond, F.lit(i)) if index is None else index.when(cond, F.lit(i))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return index, label


def customer_segment(top_plan: str) -> Column:
    """Segment by app usage; the first rule that holds wins, so null or 0 apps fall in the last branch."""
    apps = c("apps_used")
    return (
        F.when(apps == 1, F.lit("Single-app (1)"))
        .when(apps.between(2, 4), F.lit("Multi-app (2–4)"))
        .when((apps >= 5) & (c("plan") != top_plan), F.lit("Power user (5+)"))
        .otherwise(F.lit(top_plan))
    )


RISK_SEVERITY = {"Critical": 1, "High": 2, "Medium": 3, "Low": 4}


def churn_risk_flag() -> Column:
    """Critical / High / Medium / Low from apps, logins and tenure; first rule that holds wins."""
    apps, logins, tenure = c("apps_used"), c("monthly_logins"), c("tenure_months")
    return (
        F.when((apps == 1) & (logins < 5) & (tenure <= 5), F.lit("Critical"))
        .when((apps <= 2) & (logins < 10) & (tenure <= 6), F.lit("High"))
        .when((logins < 8) & (tenure <= 12), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def severity(flag: Column) -> Column:
    expr = None
    for name, rank in RISK_SEVERITY.items():
        expr = F.when(flag == name, F.lit(rank)) if expr is None else expr.when(flag == name, F.lit(rank))
    return expr


# Base churn propensity per plan, before the usage factors.
PLAN_BASE_PROPENSITY = {
    "Free": "0.55",
    "Standard": "0.35",
    "Professional": "0.22",
    "Enterprise": "0.12",
    "Suite": "0.06",
}
PROPENSITY_CAP = "0.95"


def _dec(text: str) -> Column:
    return F.lit(Decimal(text))


def churn_propensity_exact() -> Column:
    """Rule-based churn propensity in [0, 0.95] as an exact decimal.

    Base by plan, times 1.5 for a single app or 0.5 for five or more; 1.4 below 5 logins or 0.6 above
    25; 1.2 above 3 tickets; 1.3 for tenure 2 to 5 months. A factor whose input is null is 1.
    """
    plan = c("plan")
    base = None
    for name, value in PLAN_BASE_PROPENSITY.items():
        base = F.when(plan == name, _dec(value)) if base is None else base.when(plan == name, _dec(value))
    apps, logins, tickets, tenure = c("apps_used"), c("monthly_logins"), c("support_tickets"), c("tenure_months")
    one = _dec("1.0")
    factors = [
        F.when(apps == 1, _dec("1.5")).when(apps >= 5, _dec("0.5")).otherwise(one),
        F.when(logins < 5, _dec("1.4")).when(logins > 25, _dec("0.6")).otherwise(one),
        F.when(tickets > 3, _dec("1.2")).otherwise(one),
        F.when(tenure.between(2, 5), _dec("1.3")).otherwise(one),
    ]
    product = reduce(lambda acc, f: acc * f, factors, base)
    # null for a plan without a base rate, where least() alone would return the cap
    return F.when(product.isNotNull(), F.least(product, _dec(PROPENSITY_CAP)))


def churn_propensity() -> Column:
    """Rule-based churn propensity as double."""
    return churn_propensity_exact().cast("double")


def upsell_points() -> Column:
    """+2 for 4+ apps, +2 for 15+ logins, +1 for 10+ seats, +1 for 6+ months of tenure; nulls add 0."""
    def pts(cond: Column, n: int) -> Column:
        return F.when(cond, F.lit(n)).otherwise(F.lit(0))

    return (
        pts(c("apps_used") >= 4, 2)
        + pts(c("monthly_logins") >= 15, 2)
        + pts(c("seats") >= 10, 1)
        + pts(c("tenure_months") >= 6, 1)
    )


def upsell_rule_flag(points: Column, top_plan: str) -> Column:
    """1 when an active customer below the top plan has 4+ points, else 0."""
    eligible = (c("plan") != top_plan) & (c("churned") == 0)
    return F.when(F.coalesce(eligible, F.lit(False)) & (points >= 4), F.lit(1)).otherwise(F.lit(0))


def shortlist_rule(top_plan: str) -> Column:
    """Stricter upsell rule of the shortlist: active, below the top plan, 4+ apps, 15+ logins, 6+ months."""
    cond = (
        (c("churned") == 0)
        & (c("plan") != top_plan)
        & (c("apps_used") >= 4)
        & (c("monthly_logins") >= 15)
        & (c("tenure_months") >= 6)
    )
    return F.coalesce(cond, F.lit(False))


def active_lower_plan(top_plan: str) -> Column:
    """Active customers below the top plan: the population that can be upsold."""
    return F.coalesce((c("churned") == 0) & (c("plan") != top_plan), F.lit(False))


QUADRANTS = ["high risk + upsell", "high churn risk", "upsell ready", "healthy"]


def quadrant(churn_score: Column, upsell_score: Column, risk: float, ready: float) -> Column:
    """Churn-risk by upsell-readiness quadrant; first rule that holds wins."""
    hi_risk = F.coalesce(churn_score > risk, F.lit(False))
    hi_up = F.coalesce(upsell_score > ready, F.lit(False))
    return (
        F.when(hi_risk & hi_up, F.lit(QUADRANTS[0]))
        .when(hi_risk, F.lit(QUADRANTS[1]))
        .when(hi_up, F.lit(QUADRANTS[2]))
        .otherwise(F.lit(QUADRANTS[3]))
    )


def band(value: Column, cuts: list[tuple[float, str]], otherwise: str) -> Column:
    """Label of the first (limit, label) with value < limit, else ``otherwise``; null value gives null."""
    expr = None
    for limit, label in cuts:
        expr = F.when(value < limit, F.lit(label)) if expr is None else expr.when(value < limit, F.lit(label))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(otherwise)))


def month_start(col: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col, "month")


def quarter_start(col: Column) -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(col, "quarter")


def quarter_label(col: Column) -> Column:
    """Quarter label like 2024Q2."""
    return F.concat(F.year(col).cast("string"), F.lit("Q"), F.quarter(col).cast("string"))


def churn_month_start(signup: str = "signup_date", churn_month: str = "churn_month") -> Column:
    """First day of the month the customer left: signup month plus churn_month calendar months."""
    return F.add_months(month_start(c(signup)), c(churn_month).cast("int"))


def any_true(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)
