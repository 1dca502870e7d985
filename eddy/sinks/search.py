"""Stage rows as search-index documents and send them in bulk.

A document is a flat map of string fields.  Documents without an id of
their own are appended, so identical documents are all kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.session import ship_package


def documents(df: DataFrame, index: str, fields: Mapping[str, Column]) -> DataFrame:
    """``index`` plus one string column per document field."""
    return df.select(F.lit(index).alias("index"), *[col.cast("string").alias(name) for name, col in fields.items()])


def bulk_lines(docs: DataFrame, id_col: str | None = None) -> DataFrame:
    """Bulk-API NDJSON: an action line then the source line per document."""
    source_cols = [c for c in docs.columns if c != "index"]
    meta = F.struct(F.col("index").alias("_index"), *([F.col(id_col).alias("_id")] if id_col else []))
    action = F.to_json(F.struct(meta.alias("index")))
    source = F.to_json(F.struct(*source_cols))
    return docs.select(F.explode(F.array(action, source)).alias("line"))


def send(docs: DataFrame, client_factory: Callable[[], object], batch_size: int = 1000) -> None:
    """Send documents with one client per task, in batches of ``batch_size``.

    ``client_factory()`` is called on the executor and must return an object
    with ``bulk(index, documents)`` and ``close()``.
    """
    ship_package(docs.sparkSession)

    def run(rows):
        client = client_factory()
        try:
            batch: list[tuple[str, dict]] = []
            for row in rows:
                d = row.asDict()
                batch.append((d.pop("index"), d))
                if len(batch) >= batch_size:
                    _flush(client, batch)
                    batch = []
            if batch:
                _flush(client, batch)
        finally:
            client.close()

    docs.foreachPartition(run)


def _flush(client, batch):
    by_index: dict[str, list[dict]] = {}
    for index, doc in batch:
        by_index.setdefault(index, []).append(doc)
    for index, docs in by_index.items():
        client.bulk(index, docs)
