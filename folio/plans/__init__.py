"""End-to-end jobs over a folder of review tables.

Each public job takes ``(spark, tables_dir, ...)`` and returns a DataFrame;
jobs that publish tables write them under :func:`folio.session.output_dir`
and return what they wrote.
"""
