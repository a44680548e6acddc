"""Subscription lifecycle status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trial with no end date is treated as having ended on this day.
MISSING_TRIAL_END = dt.date(1900, 1, 1)


def derived_subscription_status(
    status: Column, canceled_at: Column, ended_at: Column, trial_end: Column, as_of: dt.date
) -> Column:
    """First matching rule wins.

    ended -> ``churned``; canceled -> ``canceled``; a trial whose end date is
    on or after ``as_of`` -> ``trial``, an earlier (or missing) one ->
    ``expired_trial``; otherwise the status itself.
    """
    trial_end_day = F.coalesce(F.to_date(trial_end), F.lit(MISSING_TRIAL_END))
    return (
        F.when(ended_at.isNotNull(), F.lit("churned"))
        .when(canceled_at.isNotNull(), F.lit("canceled"))
        .when((status == F.lit("trial")) & (trial_end_day >= F.lit(as_of)), F.lit("trial"))
        .when(status == F.lit("trial"), F.lit("expired_trial"))
        .otherwise(status)
    )
