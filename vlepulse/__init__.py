"""vlepulse: engagement and outcome analytics for course click logs on Apache Spark.

The library rolls large learning-platform click logs up to one feature row per
course enrolment, profiles and cleans the result, computes descriptive
statistics as tables, and tunes, evaluates and explains random-forest models of
course outcomes. Every operator takes and returns Spark DataFrames.
"""

__all__ = ["schemas"]
