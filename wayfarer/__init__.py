"""Behavioural customer segmentation for a travel-booking site, on Spark.

The package cleans the raw users, sessions, flights and hotels exports,
selects active users, builds per-user features in two models (bookings keyed
by user, or reached through the trips of a user's sessions), splits users
into segments with k-means, gives each segment a perk, checks data quality
before publishing, and measures how separable the segments are with
cross-validated classifiers.

Layout:

* ``wayfarer.functions`` - column builders (parsing text, night counts, perks)
* ``wayfarer.operators`` - DataFrame -> DataFrame steps (cleaning, cohort,
  features, quality, profiling, clustering, classifiers, evaluation)
* ``wayfarer.sources`` - reading the raw tables and publishing results
* ``wayfarer.plans`` - complete jobs taking ``(spark, data_dir)``
* ``wayfarer.streaming`` - incremental ingestion and running cohort counts
"""

__version__ = "0.1.0"
