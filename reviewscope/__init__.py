"""reviewscope: game-review analytics as composable Spark DataFrame jobs.

Every public function takes and returns ``pyspark.sql.DataFrame`` objects, so the
work is planned by Catalyst and runs distributed; nothing collects table rows to
the Spark driver.

Sub-packages:

* ``functions`` - column expressions (text length, unit conversion, validity rule,
  CSV record field splitting).
* ``sources``   - readers and writers: typed/quoted/inferred CSV scans, raw export
  record parsing, lossless CSV round trips, per-game histogram folders.
* ``operators`` - table operations: cleaning, per-game rankings, dataset profile,
  review-length histograms and statistics, per-game cohorts, sentiment trends,
  version dedup, a logistic fit of sentiment on review length, size-checked joins.
* ``plans``     - end-to-end jobs with input/output paths (playtime report, length
  report, combined report, per-game study, export ingest, review upsert).
* ``streaming`` - Structured Streaming versions of the running counts, latest-version
  upkeep and continuous export ingest, with checkpointed state.

``queries`` binds every job to a folder of tables (``run_<name>(spark, folder)``);
``tables`` opens those tables; ``session`` builds sessions and finds the shared
checkpoint folder.
"""

from reviewscope.schema import REVIEW_COLUMNS, REVIEW_SCHEMA

__all__ = ["REVIEW_COLUMNS", "REVIEW_SCHEMA"]
