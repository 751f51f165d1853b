"""Search-index export.

Documents are written in the bulk format of Elasticsearch-compatible indices:
an action line naming the index (and the document id, when one is given)
followed by the document itself.  Both lines are produced in one row, so no
partition boundary can separate an action from its document, and every task
writes its own bulk file in parallel.  Where the index connector is installed,
:func:`write_to_index` sends the rows straight to the cluster instead.

Indices no longer have mapping types, so an ``index/type`` resource keeps only
the index name.  Without a document id the index generates one, and a rerun
adds the documents again; with an id a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def index_name(resource: str) -> str:
    """``index/type`` resources keep only the index."""
    return resource.split("/", 1)[0]


def bulk_lines(docs: DataFrame, resource: str, doc: str = "doc", doc_id: str | None = None) -> DataFrame:
    """One ``value`` row per document: the action line, a newline, the document."""
    meta: Column
    if doc_id is None:
        meta = F.struct(F.lit(index_name(resource)).alias("_index"))
        action = F.to_json(F.struct(meta.alias("index")))
    else:
        meta = F.struct(F.lit(index_name(resource)).alias("_index"), F.col(doc_id).alias("_id"))
        action = F.to_json(F.struct(meta.alias("index")))
    return docs.select(F.concat(action, F.lit("\n"), F.col(doc)).alias("value"))


def write_bulk_files(
    docs: DataFrame, path: str, resource: str, doc: str = "doc", doc_id: str | None = None
) -> None:
    """Write bulk request files into a new folder, one per task; fails if it exists."""
    bulk_lines(docs, resource, doc, doc_id).write.mode("errorifexists").text(path)


def write_to_index(
    docs: DataFrame,
    resource: str,
    doc: str = "doc",
    doc_id: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Send JSON documents to an index through the index connector.

    Requires the connector on the classpath; ``options`` carry its settings
    (nodes, credentials).  The index is created when missing.
    """
    opts = {"es.input.json": "true", "es.index.auto.create": "true"}
    if doc_id is not None:
        opts["es.mapping.id"] = doc_id
        opts["es.write.operation"] = "index"
    opts.update(options or {})
    cols = [doc] + ([doc_id] if doc_id else [])
    (
        docs.select(*cols)
        .write.format("org.elasticsearch.spark.sql")
        .options(**opts)
        .mode("append")
        .save(index_name(resource))
    )
