"""Demographic analytics for longitudinal residency registers, on Spark.

A residency episode is one person living in one household from a start event
(baseline enumeration, birth, in-migration) to an end event (out-migration,
death, end of observation), or still open. The package cleans raw episode
exports, computes the population, migration, household and age-structure
figures of a surveillance dashboard, estimates survival curves, fits and
scores the dashboard's models, and keeps the cleaned tables current from
streamed exports and visit updates.

Layout:

- ``sources``: readers with declared schemas for the episode export, the
  visit updates and the scoring forms.
- ``functions``: column expressions (strict parsing, census dates, ages,
  reproducible split buckets).
- ``operators``: DataFrame-to-DataFrame building blocks: cleaning,
  profiling, population counts, households, migration, survival, updates.
- ``models``: feature preparation, the population trend, the age, birth and
  death models and their evaluation.
- ``plans``: end-to-end jobs taking ``(spark, source_dir)``, including the
  nightly dashboard refresh.
- ``streaming``: Structured Streaming jobs for incremental exports and updates.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
