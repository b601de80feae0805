"""claimlens: a PySpark analytics build for yearly medical provider-by-service claims.

The package turns yearly flat release files into typed raw tables, builds a star schema
(providers, procedures, geography, dates and a claims fact), checks data quality before and
after each build, answers dashboard measures under slicers and per-user row filters, compares
a table with its earlier loads and merges change feeds with Structured Streaming.

Layout:
    sources    reading releases and tables, writing raw and mart tables
    functions  Column-level expressions (parsing, labels, keys, calendar, exact rounding)
    operators  DataFrame-level building blocks (dedup, medians, checks, history, CDC, security)
    plans      named jobs that read tables and return result DataFrames
    streaming  incremental merges and append streams
"""

__version__ = "0.1.0"
