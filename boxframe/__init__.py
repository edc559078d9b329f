"""boxframe: object-detection dataset analytics as Spark DataFrame jobs.

The package turns nested per-image label documents, detector output files,
image listings and COCO-layout tables into flat DataFrames, profiles them,
exports and audits YOLO label folders, and scores predictions against ground
truth.  Everything is a plain function from DataFrames (or a table folder) to
a DataFrame, so Catalyst plans each job as a whole.

Layout:
  sources/    readers and writers of the input tables and file formats
  functions/  column expressions (box geometry, paths, text) and small helpers
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs over a table folder, one per published query
  streaming/  Structured Streaming variants of ingest, evaluation and export
"""

from boxframe.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
