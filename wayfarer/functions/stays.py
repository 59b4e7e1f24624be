"""Night counts for hotel stays.

Two counts are in use. The user-keyed features count whole 24-hour periods;
the trip-keyed features count calendar days and add a night when the guest
leaves after the checkout time plus a grace period. Stay times are wall-clock
values, so both counts work on plain differences between them; functions that
go through the session time zone would gain or lose hours when clocks change.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

def elapsed_nights(check_in: Column, check_out: Column) -> Column:
    """Complete 24-hour periods from check-in to check-out, at least 0.

    Null when either time is null.
    """
    periods = F.extract(F.lit("DAY"), check_out - check_in)
    return F.when(check_in.isNotNull() & check_out.isNotNull(),
                  F.greatest(periods, F.lit(0)).cast("bigint"))


def realistic_nights(check_in: Column, check_out: Column, checkout_hour: int = 11,
                     grace_hours: int = 1) -> Column:
    """Calendar days between the stay dates, plus one for a late check-out.

    A check-out strictly later than ``checkout_hour + grace_hours`` o'clock adds
    a night. The result is floored at 0 and is null when either time is null.
    """
    days = F.datediff(F.to_date(check_out), F.to_date(check_in))
    midnight = F.to_date(check_out).cast("timestamp_ntz")
    late = (check_out > midnight + F.make_dt_interval(hours=F.lit(checkout_hour + grace_hours))).cast("int")
    return F.when(check_in.isNotNull() & check_out.isNotNull(),
                  F.greatest(days + late, F.lit(0)).cast("bigint"))
