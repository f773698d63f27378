"""Spark jobs for county-by-year environmental measurements.

Loads JSON exports into a typed, year-partitioned table, audits the stored
text table that earlier loads produced, and answers parameterised reports
(totals, means, extremes, rankings, trends) by year, state, county and
measure.  Every job is a Spark DataFrame plan; see ``measure_lake.jobs`` for
one entry point per job.
"""
