"""Attaching perks to segment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wayfarer.functions import TRIP_MODEL_PERKS, USER_MODEL_PERKS, perk_of


def assign_perks(df: DataFrame, mapping=USER_MODEL_PERKS, label_col: str = "cluster_id",
                 perk_col: str = "perk") -> DataFrame:
    """Append the perk of ``label_col``; unmapped or null labels give `Unknown`.

    A missing label column is an error, not a column of `Unknown`.
    """
    if label_col not in df.columns:
        raise ValueError(f"no segment column {label_col!r}; the table has {df.columns}")
    return df.withColumn(perk_col, perk_of(F.col(label_col), mapping))


def perks_under_both_maps(df: DataFrame, label_col: str = "cluster_id") -> DataFrame:
    """The perk of each label under the user-keyed and the trip-keyed perk maps."""
    with_user = assign_perks(df, USER_MODEL_PERKS, label_col, "perk_user_model")
    return assign_perks(with_user, TRIP_MODEL_PERKS, label_col, "perk_trip_model")
