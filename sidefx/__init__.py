"""sidefx: adverse drug event analytics on Apache Spark.

The package turns landed adverse event reports into typed tables, reduces raw
product spellings to canonical drug names, selects a cohort of reports and
computes how often each side effect is reported for each drug and condition.
On top of those shares it ranks and compares drugs against ranked lists of side
effects to avoid, screens drug and effect pairs for disproportionate reporting
and serves web requests in bulk.

All figures are shares of submitted reports, not clinical risks.

Layout:
    functions  column expressions shared by every job (normalisation, dates, rounding)
    sources    table schemas, readers and writers
    operators  DataFrame -> DataFrame building blocks, one module per topic
    plans      whole jobs over a folder of tables, including the steps that write tables
    streaming  Structured Streaming versions of the ingest and serving jobs
"""

__version__ = "0.1.0"
