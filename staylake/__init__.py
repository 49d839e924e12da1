"""staylake: Spark jobs that prepare short-term rental data for analysis.

The package turns stored portal pages into download plans and file manifests,
reads landed gzip CSV snapshots, cleans, types, validates and labels listing
rows, profiles the source tables, flattens stored point-of-interest and
weather responses, and builds the analysis tables the project needs on top of
them. Every job is expressed with the DataFrame API so Catalyst plans it and
the work runs on the executors.

Layout:
    functions/  column expressions (text, numbers, taxonomy, geography, dates)
    sources/    readers: tables, CSV dialects, landed gzip files, JSON payloads
    operators/  DataFrame -> DataFrame building blocks, grouped by subject
    plans/      named jobs taking (spark, table_dir) and returning a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
