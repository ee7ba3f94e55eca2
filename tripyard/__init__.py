"""tripyard: a ride-hailing warehouse built on Spark DataFrames.

Raw feeds (ride events, payments, GPS pings and versioned rider, driver and
vehicle records) are cleaned into one-row-per-key tables, loaded into type-1
dimensions with stable surrogate keys, and resolved into ride and payment
facts. Reports, data-quality checks and streaming maintenance jobs are built
on the same operators.

Subpackages:
    functions  column expressions (time parsing, text keys, money, geodesy)
    operators  DataFrame -> DataFrame building blocks (dedup, fold, keys, ...)
    sources    feed schemas, JSON and Parquet reads, versioned table writes
    plans      the warehouse tables and the reports over them
    streaming  Structured Streaming jobs that maintain tables incrementally
"""

__version__ = "0.1.0"
