"""cohortwise: explainable risk scoring and cohort segmentation on Spark.

The library scores every student record against chained fuzzy rules with
certainty factors, explains each score with a per-rule trace, segments the
cohort with k-means chosen by silhouette, and profiles the intake columns.
Every step is a ``DataFrame -> DataFrame`` function, so the same operators run
on a laptop sample and on a cluster-sized intake.
"""

__version__ = "0.1.0"
