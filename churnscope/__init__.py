"""Subscription analytics on Spark.

Churn, revenue, cohort, risk, upsell and model-scoring jobs over a customer snapshot, its change
feed, a support ticket log and a product usage event log. Every job is a DataFrame-in,
DataFrame-out function built from Spark SQL and Spark ML primitives.
"""

__version__ = "0.1.0"
