"""Jobs over a folder of raw tables: each takes (spark, folder) and returns a DataFrame.

A job reads the raw Parquet tables it needs, collapses re-sent copies where
its report counts entities, runs the operators and, where the report is meant
to be kept, writes it below the session's output folder.
"""
