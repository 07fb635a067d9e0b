"""quire: a book shop's multi-source ingestion and publishing, as Spark jobs.

Raw inputs (a transactions export, the SQL order table and its snapshots,
fetched listing pages, book-search responses and a landing folder of files)
become typed, de-duplicated datasets, reports and published tables. See
``quire.plans`` for the jobs, each a function of (spark, data_dir).
"""
