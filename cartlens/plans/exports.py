"""A warehouse that grows export by export.

Each export adds its own folder of files, so nothing that is stored is ever
rewritten.  A row that is stored already is dropped, one whose key is stored
with other content is rejected, and foreign keys may point to stored parents.
Otherwise the rules are those of ``load_with_quarantine``.

An export counts once its record is written, which lists its folders.  Until
then its finished tables have records of their own, so that a stopped load goes
on where it stopped.

Layout below the warehouse folder: ``data/<table>-<id>/part=stored|rejected``,
``progress/<export>/<table>`` and ``exports/<export>``.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from cartlens.operators import conform
from cartlens.operators.constraints import first_violation
from cartlens.plans.load import (
    CONFORM, REPORT_SCHEMA, TARGETS, Target, conflicting_keys, content, dependency_levels, missing_keys, noted,
)
from cartlens.sources.markers import read_record, write_record

_CONTENT = ["_content_a", "_content_b"]
_COUNTS = ("rows_read", "rows_written", "rows_quarantined", "duplicates_dropped")
_COUNT_OF = {"stored": "rows_written", "rejected": "rows_quarantined"}


def _has_own_key(t: Target) -> bool:
    """Whether the source gives the key; reviews get theirs when they are stored."""
    return bool(t.key) and t.name != "reviews"


def export_records(spark: SparkSession, warehouse: str) -> list[dict]:
    """The records of all finished exports, the first one first."""
    try:
        rows = spark.read.parquet(f"{warehouse}/exports/*").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((json.loads(r["payload"]) for r in rows), key=lambda r: r["number"])


def _rows(spark: SparkSession, tables: list[dict], part: str) -> DataFrame | None:
    """The stored or rejected rows that the given table records list; None if there are none."""
    folders = [f"{t['folder']}/part={part}" for t in tables if t[_COUNT_OF[part]]]
    return spark.read.schema(StructType.fromJson(tables[-1]["schema"])).parquet(*folders) if folders else None


def _of_table(records: list[dict], name: str) -> list[dict]:
    return [r["tables"][name] for r in records if "folder" in r["tables"][name]]


def stored_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """One warehouse table with the rows of all finished exports."""
    tables = _of_table(export_records(spark, warehouse), name)
    if not tables:
        raise ValueError(f"no finished export has the table {name}")
    rows = _rows(spark, tables, "stored")
    if rows is None:
        rows = spark.createDataFrame([], StructType.fromJson(tables[-1]["schema"]))
    return rows.drop(*_CONTENT, "_reason", "_source_values")


def rejected_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """All quarantined rows: ``export, table_name, reason, source_values``."""
    out = spark.createDataFrame([], "export string, table_name string, reason string, source_values string")
    for record in export_records(spark, warehouse):
        for name, table in record["tables"].items():
            if table["rows_quarantined"]:
                rows = _rows(spark, [table], "rejected")
                out = out.unionByName(
                    rows.select(
                        F.lit(record["export"]).alias("export"), F.lit(name).alias("table_name"),
                        F.col("_reason").alias("reason"), F.col("_source_values").alias("source_values"),
                    )
                )
    return out


def new_rows(t: Target, raw: DataFrame, stored: DataFrame | None, parents: dict[str, list[DataFrame]], notes: str) -> DataFrame:
    """The rows of an export that are not stored yet, with ``_reason`` where they are rejected.

    ``parents`` has for each parent table the stored rows and the export's own.
    Rejected rows keep their source values as JSON text.  Keys that are stored,
    repeated or missing are found among the keys alone and noted below
    ``notes``, so that whole rows are seldom shuffled to join them.
    """
    def conformed(rows: DataFrame, extra: list[str]) -> DataFrame:
        rows = rows.withColumn("review_record_id", F.lit(0).cast("bigint")) if t.name == "reviews" else rows
        rows = CONFORM[t.name](rows, extra=extra)
        return rows.select("*", *content([c for c in rows.columns if c not in ("review_record_id", *extra)], _CONTENT))

    # Without a key repeated rows all count, but for those that an earlier export brought.
    distinct = raw.dropDuplicates() if t.key else raw
    distinct = distinct.withColumn("_rule", first_violation(t.source, raw.columns)).withColumn("_source", F.struct(*raw.columns))
    rows = conformed(distinct, ["_rule", "_source"])
    columns = [c for c in rows.columns if c not in ("_rule", "_source", *_CONTENT)]
    reason = F.when(F.col("_rule").isNotNull(), "row_rule")
    keys = list(t.key) if _has_own_key(t) else _CONTENT
    if stored is not None:
        known = stored.select(*keys, *[F.col(c).alias(f"_stored{c}") for c in _CONTENT]).join(conformed(raw, []).select(keys), keys, "left_semi")
        rows = rows.join(noted(known.distinct(), f"{notes}/stored"), keys, "left")
        equal = [F.coalesce(F.col(c) == F.col(f"_stored{c}"), F.lit(False)) for c in _CONTENT]
        rows = rows.where(~(equal[0] & equal[1]))
        # What is left has a stored key with other content.
        reason = reason.when(F.col(f"_stored{_CONTENT[0]}").isNotNull(), "primary_key")
    if _has_own_key(t):
        sources = raw.select(*content(raw.columns, ("_source_a", "_source_b")), *raw.columns)
        repeated = conflicting_keys(conformed(sources, ["_source_a", "_source_b"]), keys, ["_source_a", "_source_b"])
        rows = rows.join(noted(repeated, f"{notes}/repeated").withColumn("_repeated", F.lit(True)), keys, "left")
        reason = reason.when(F.col("_repeated"), "primary_key")
    for i, (column, parent, key) in enumerate(t.parents):
        missing = noted(missing_keys(raw, column, [rows.select(key) for rows in parents[parent]]), f"{notes}/missing_{column}")
        rows = rows.join(missing.withColumn(f"_missing{i}", F.lit(True)), column, "left")
        reason = reason.when(F.col(f"_missing{i}"), "foreign_key")
    values = F.to_json(F.struct(*[F.col("_source")[c].cast("string").alias(c) for c in raw.columns]))
    return rows.withColumn("_reason", reason).select(
        *columns, *_CONTENT, "_reason", F.when(F.col("_reason").isNotNull(), values).alias("_source_values")
    )


def _numbered(spark: SparkSession, reviews: DataFrame, stored: DataFrame | None, staged: str) -> DataFrame:
    """Reviews to store get the numbers after the highest stored one, in the order of their content."""
    reviews.write.parquet(staged)
    reviews = spark.read.schema(reviews.schema).parquet(staged)
    highest = stored.agg(F.max("review_record_id")).first()[0] if stored is not None else None
    good = reviews.where("_reason is null").drop("review_record_id")
    good = conform.number_rows(good.orderBy(good.columns), "review_record_id", start=(highest or 0) + 1)
    return good.select(reviews.columns).unionByName(reviews.where("_reason is not null"))


def _load_table(spark: SparkSession, t: Target, raw: DataFrame, warehouse: str, earlier: list[dict], loaded: dict[str, dict]) -> dict:
    """Write one table's new and rejected rows to a folder of its own and return its record."""
    stored = _rows(spark, _of_table(earlier, t.name), "stored")
    parents = {
        parent: [
            rows for tables in (_of_table(earlier, parent), [loaded[parent]] if "folder" in loaded[parent] else [])
            if (rows := _rows(spark, tables, "stored")) is not None
        ]
        for _, parent, _ in t.parents
    }
    folder = f"{warehouse}/data/{t.name}-{uuid.uuid4().hex}"
    rows = new_rows(t, raw, stored, parents, f"{folder}-keys")
    if t.name == "reviews":
        rows = _numbered(spark, rows, stored, f"{folder}-staged")
    part = F.when(F.col("_reason").isNull(), "stored").otherwise("rejected")
    rows.withColumn("part", part).write.partitionBy("part").parquet(folder)
    record = {"folder": folder, "schema": rows.schema.jsonValue()}
    counts = spark.read.schema("part string").parquet(folder).groupBy("part").count().collect()
    by_part = {r["part"]: r["count"] for r in counts}
    read, good, bad = raw.count(), by_part.get("stored", 0), by_part.get("rejected", 0)
    return record | dict(zip(_COUNTS, (read, good, bad, read - good - bad)))


def load_export(spark: SparkSession, sources: dict[str, DataFrame], warehouse: str, export: str, parallel: int = 4) -> DataFrame:
    """Add the new rows of an export to the warehouse; exports are loaded one at a time.

    ``sources`` has raw tables by source name; an absent one adds nothing.
    Returns one row per warehouse table with the rows read, written,
    quarantined and dropped as duplicates, repeated in the export or stored
    before.  ``export`` names the load: one that was stopped goes on under the
    same name, and a finished one only returns its report again.  Rows are
    compared as they are stored, after typing.  Without a key (geolocation),
    equal rows of one export are all stored.
    """
    earlier = export_records(spark, warehouse)
    record = next((r for r in earlier if r["export"] == export), None)
    if record is None:
        loaded: dict[str, dict] = {}

        def load(t: Target) -> dict:
            progress = f"{warehouse}/progress/{export}/{t.name}"
            done = read_record(spark, progress)
            if done is None:
                nothing = dict.fromkeys(_COUNTS, 0)
                done = _load_table(spark, t, sources[t.source], warehouse, earlier, loaded) if t.source in sources else nothing
                write_record(spark, progress, done)
            return done

        for level in dependency_levels(TARGETS):
            with ThreadPoolExecutor(max_workers=parallel) as pool:
                loaded |= dict(zip([t.name for t in level], pool.map(load, level)))
        record = {"export": export, "number": len(earlier) + 1, "tables": loaded}
        write_record(spark, f"{warehouse}/exports/{export}", record)
    return spark.createDataFrame([(t.name, *(record["tables"][t.name][c] for c in _COUNTS)) for t in TARGETS], REPORT_SCHEMA)
