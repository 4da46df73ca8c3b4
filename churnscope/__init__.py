"""churnscope: subscription (SaaS) product analytics as Spark DataFrame jobs.

From five tables (accounts, subscriptions, feature_usage, support_tickets and
churn_events) the library computes trial-to-paid conversion, feature adoption,
cohort retention, recurring-revenue trends, churn drivers and a risk label for
every account.

Layout:

- ``sources``: table schemas, checked loading, and writers (overwrite, merge).
- ``functions``: column expressions shared by every job (exact rounding,
  month arithmetic, bucket labels).
- ``operators``: reusable account-grain building blocks (conversion status,
  paid usage, churned set, support summaries, cohorts).
- ``plans``: the analyses themselves, one function per result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one ``(spark, root) -> DataFrame`` function per analysis, which
  loads the tables under ``root`` and runs it.

Every function takes and returns DataFrames and triggers no action, so Spark
plans each analysis as a whole.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
