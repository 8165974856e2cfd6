"""starwright: a sales warehouse and its analyses, built as Spark DataFrame jobs.

The package loads order-line feeds, checks their quality, keeps a star schema with
stable surrogate keys and Type 2 customer history, answers five business questions
over the star, and resamples sales history into new feed files.

Layout:
    functions/  column expressions (parsing, rounding, hashing draws)
    sources/    reading and writing feeds, CSV files and warehouse snapshots
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      multi-step loads (bootstrap, refresh, publish, analyses)
    streaming/  continuous ingestion of landing files
    jobs        one function per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
