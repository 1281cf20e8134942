"""podium: athlete-results ETL and reports on Spark.

The library loads scraped Olympic result lines and athlete biographies from
Parquet, turns their free-text fields into typed tables, publishes those tables
to Parquet folders or a relational database, and reports on medals,
participation and physique.  Every step is a plain function over DataFrames
built from Spark's own expressions, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans partial aggregation for every grouping.

Layers:

* ``podium.functions``  column expressions that parse one text field each;
* ``podium.operators``  table transforms: cleaning, filters, award and
  participation sets, joins, ranking;
* ``podium.sources``    Parquet and JDBC reads and writes;
* ``podium.plans``      reports, data-quality audits, analytics and the
  end-to-end publishing job, each with a ``run_*`` entry point taking
  ``(spark, source_dir)``;
* ``podium.streaming``  the same cleaning and counting over files that arrive
  in a folder.
"""

__version__ = "0.1.0"
