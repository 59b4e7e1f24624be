"""Small value rules shared by the jobs: discount rates, airline spelling, perks."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

# Perk of each segment in the user-keyed model, by cluster number.
USER_MODEL_PERKS = {
    0: "Free checked bag",
    1: "No cancellation fees",
    2: "Exclusive discounts",
    3: "One night free hotel with flight",
}

# Perk of each segment in the trip-keyed model, by cluster number.
TRIP_MODEL_PERKS = {
    0: "Exclusive Discounts",
    1: "Free Checked Bag",
    2: "No Cancellation Fees",
    3: "1 Night Free with Flight",
}

UNKNOWN_PERK = "Unknown"


def discount_rate(discount: Column, total: Column) -> Column:
    """``discount / total``; null when either is null or NaN or the total is 0.

    The rate is not clamped, so bad source rows stay visible to the checks.
    """
    usable = (discount.isNotNull() & ~F.isnan(discount)
              & total.isNotNull() & ~F.isnan(total) & (total != 0))
    return F.when(usable, F.try_divide(discount, total))


def replace_literal(col: Column, old: str, new: str) -> Column:
    """Replace every exact, case-sensitive occurrence of ``old``; not a regex."""
    return F.replace(col, F.lit(old), F.lit(new))


def unify_airline(col: Column) -> Column:
    """Spell `Air Lines` as `Airlines`, the form most carriers use."""
    return replace_literal(col, "Air Lines", "Airlines")


def perk_of(cluster: Column, mapping: dict[int, str] = USER_MODEL_PERKS) -> Column:
    """Perk for a cluster number; unmapped or null numbers give `Unknown`."""
    pairs = chain.from_iterable((F.lit(int(k)), F.lit(v)) for k, v in sorted(mapping.items()))
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, cluster.cast("int")), F.lit(UNKNOWN_PERK))
