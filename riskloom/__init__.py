"""riskloom: rare-event risk analytics as composable Spark DataFrame jobs.

Subpackages
-----------
sources    readers, ingest jobs and writers (Parquet, CSV, JSON, JDBC, saved HTML pages)
functions  Column expressions (money arithmetic, safe ratios, great-circle distance, ...)
operators  DataFrame -> DataFrame building blocks (profiling, risk reports, ranking,
           threshold sweeps, cleaning, splitting, models)
plans      the named jobs: fraud, credit and launch analyses over a folder of tables
streaming  Structured Streaming versions of the ledger jobs
"""

__version__ = "0.1.0"
