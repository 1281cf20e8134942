"""Jobs over the raw tables: reports, data-quality audits, analytics and publishing.

Each ``run_*`` function takes ``(spark, source_dir)``, reads the raw tables of
that folder and returns a lazy DataFrame.
"""
