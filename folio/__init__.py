"""folio: book-review analytics on Apache Spark.

The package turns raw review exports into enriched tables, text features,
rating models and scored predictions. Everything is expressed as Spark
DataFrame, MLlib and Structured Streaming work:

- ``folio.functions``: ``Column -> Column`` building blocks (vote parsing,
  text cleaning, dates, rating labels, rounding).
- ``folio.operators``: ``DataFrame -> DataFrame`` steps (filters, group
  statistics, sampling and splitting, text vectorisation, models,
  evaluation, run-log queries).
- ``folio.sources``: readers for the review tables and for landed CSV/ZIP
  export files, plus Parquet/CSV sinks.
- ``folio.plans``: end-to-end jobs over a folder of tables.
- ``folio.streaming``: incremental jobs over arriving files and requests.
"""

__version__ = "0.1.0"
