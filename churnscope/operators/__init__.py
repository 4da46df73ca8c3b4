"""Reusable table operators: the account-grain building blocks of the analyses."""

from churnscope.operators.churn import (
    churn_rate_by_segment,
    churn_share_by,
    churned_accounts,
    classify_plan_change,
    with_churned_flag,
)
from churnscope.operators.cohorts import account_cohorts, cohort_activity
from churnscope.operators.conversion import account_conversion_status, trial_next_paid
from churnscope.operators.engagement import account_engagement
from churnscope.operators.support import (
    account_satisfaction,
    account_support_summary,
    account_ticket_volume,
)
from churnscope.operators.usage import (
    account_feature_breadth,
    account_feature_sets,
    account_usage_summary,
    paid_feature_usage,
    paid_subscriptions,
    paid_usage_by_account_feature,
)

__all__ = [
    "account_cohorts",
    "account_conversion_status",
    "account_engagement",
    "account_feature_breadth",
    "account_feature_sets",
    "account_satisfaction",
    "account_support_summary",
    "account_ticket_volume",
    "account_usage_summary",
    "churn_rate_by_segment",
    "churn_share_by",
    "churned_accounts",
    "classify_plan_change",
    "cohort_activity",
    "paid_feature_usage",
    "paid_subscriptions",
    "paid_usage_by_account_feature",
    "trial_next_paid",
    "with_churned_flag",
]
