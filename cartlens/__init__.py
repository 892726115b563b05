"""cartlens: retail marketplace analytics on Apache Spark.

Load and audit raw marketplace extracts, report sales, build recency /
frequency / monetary (RFM) features per person, segment people with K-Means,
score the segmentation and turn it into revenue reports and a playbook.

Layout:
    sources/    reading raw tables (Parquet, CSV, JDBC) and writing results
    functions/  column expressions and distributed statistics helpers
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs over a folder of raw tables: (spark, folder) -> DataFrame
    streaming/  Structured Streaming versions of the incremental reports
"""

__version__ = "0.2.0"
