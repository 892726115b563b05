"""Reading a table such as ``customer_rfm`` from a relational database in parallel.

The query is split into slices on a numeric column (or by explicit
predicates), one Spark task per slice, so no single connection streams the
whole table.  A person id is text, so the default slicing is by a hash bucket
of it computed in the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RFM_QUERY = "SELECT customer_unique_id, recency, frequency, monetary FROM customer_rfm"


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    predicates: list[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``query``, one slice per predicate; the predicates must partition the rows."""
    return spark.read.jdbc(url=url, table=f"({query}) AS q", predicates=predicates, properties=properties or {})


def read_by_range(
    spark: SparkSession,
    url: str,
    query: str,
    column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``query`` sliced on a numeric column into ``slices`` ranges."""
    return spark.read.jdbc(
        url=url,
        table=f"({query}) AS q",
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=properties or {},
    )


def hash_slices(expression: str, slices: int) -> list[str]:
    """Predicates on a whole-number expression that together cover every row exactly once.

    Negative values go by their remainder made positive, NULLs to the first slice.
    """
    remainder = f"MOD(MOD({expression}, {slices}) + {slices}, {slices})"
    return [f"{remainder} = {i}" + (f" OR ({expression}) IS NULL" if i == 0 else "") for i in range(slices)]
