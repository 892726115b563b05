"""A warehouse that grows by further exports; all ids, names and texts are made up for the tests."""

import tempfile

import pytest

from cartlens.plans import exports
from tests.test_loading import raw_tables


def counts(report):
    return {r["table_name"]: (r["rows_written"], r["rows_quarantined"], r["duplicates_dropped"]) for r in report.collect()}


def content(df):
    return sorted(map(str, df.drop("review_record_id").collect()))


def test_stopped_export_goes_on_and_does_not_count_before(spark, monkeypatch):
    tables = raw_tables(spark)
    warehouse = tempfile.mkdtemp(prefix="exports-")
    write = exports._load_table

    def stop_at_orders(spark, t, *rest):
        if t.name == "orders":
            raise RuntimeError("stopped")
        return write(spark, t, *rest)

    monkeypatch.setattr(exports, "_load_table", stop_at_orders)
    with pytest.raises(RuntimeError, match="stopped"):
        exports.load_export(spark, tables, warehouse, "one")
    assert exports.export_records(spark, warehouse) == []
    written = []
    monkeypatch.setattr(exports, "_load_table", lambda spark, t, *rest: written.append(t.name) or write(spark, t, *rest))
    report = counts(exports.load_export(spark, tables, warehouse, "one"))
    assert sorted(written) == ["order_items", "orders", "payments", "reviews"]
    assert report == counts(exports.load_export(spark, tables, tempfile.mkdtemp(prefix="exports-"), "one"))
