"""Near-duplicate vectors by random-hyperplane hashing, confirmed by exact cosine.

Each table hashes a vector to the signs of its products with 16 random hyperplanes.
Vectors that share a label and a hash in some table are compared in double precision.
Two vectors at the threshold of 0.98 differ in one sign with a probability of 0.064, so
all 32 tables miss them with a probability of one in a million; closer vectors are
missed less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflows.llm.components import connected_components
from lakeflows.llm.key_groups import key_bounds, meeting_rows, star_edges, whole_keys
from lakeflows.session import shared_root

TABLES = 32
PLANES = 16
#: Vectors of one bucket that a task compares at a time; larger buckets are cut into blocks.
BLOCK_ROWS = 2000


def _hyperplanes(dim: int) -> np.ndarray:
    return np.random.default_rng([20_240_601, dim]).standard_normal((dim, TABLES * PLANES))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have equal lengths, as a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield batch.filter(pa.array(lengths == length))


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each vector in every table."""
    weights = (1 << np.arange(PLANES)).astype(np.int32)
    for batch in batches:
        for rows in _by_length(batch):
            vectors = _matrix(rows.column("embedding"))
            signs = (vectors @ _hyperplanes(vectors.shape[1]) > 0).reshape(len(rows), TABLES, PLANES)
            codes = (signs @ weights).astype(np.int32)
            ends = np.arange(0, codes.size + 1, TABLES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))],
                names=["vec_id", "codes"],
            )


def _compare_bucket(rows: dict[str, np.ndarray], min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted links of each vector of one bucket, and links that connect them.

    A pair counts only in the first table that brings it together.  In a pair of
    blocks only vectors of different blocks meet.
    """
    unit, codes, part, ids, copies = (rows[c] for c in ("unit", "codes", "part", "vec_id", "copies"))
    table = int(rows["table"][0])
    counts = np.zeros(len(ids), np.int64)
    src, dst = [], []
    for cut in range(0, len(ids), 256):
        a, b = np.nonzero(unit[cut : cut + 256] @ unit.T >= min_cosine)
        a += cut
        keep = (a < b) & ((part[a] < 0) | (part[a] != part[b]))
        a, b = a[keep], b[keep]
        if table:
            new = np.ones(len(a), bool)
            for t in range(table):
                new &= codes[a, t] != codes[b, t]
            a, b = a[new], b[new]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        src.append(a)
        dst.append(b)
    a, b = star_edges(len(ids), np.concatenate(src), np.concatenate(dst))
    return counts, ids[a], ids[b]


def _link_batches(min_cosine: float):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_keys(batches):
            for first, end in key_bounds(batch.column("meeting").to_numpy()):
                bucket = batch.slice(first, end - first)
                rows = {c: bucket.column(c).to_numpy() for c in ("vec_id", "copies", "part", "table")}
                rows["codes"] = _matrix(bucket.column("codes")).astype(np.int32)
                vectors = _matrix(bucket.column("embedding"))
                rows["unit"] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                counts, src, dst = _compare_bucket(rows, min_cosine)
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([rows["vec_id"][some], src])),
                        pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(dst)]),
                        pa.array(np.concatenate([counts[some], np.zeros(len(src), np.int64)])),
                    ],
                    names=["src", "dst", "n"],
                )

    return linked


def _comparable(embedding: Column) -> Column:
    """Finite, without nulls, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``min_cosine`` or more.

    ``vectors`` needs ``vec_id`` (unique, not null), ``embedding`` (array of float or
    double) and ``label``; other columns are ignored.  Returns ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id reachable over
    links) and ``kept`` (vec_id = component_id).  Vectors without a label, null or
    zero vectors and those holding a null, NaN or infinite component link with
    nothing, nor do vectors of different lengths.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = rows.where(F.col("label").isNotNull() & _comparable(F.col("embedding"))).withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    # equal vectors become one that counts as many
    distinct = (
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .checkpoint()
    )
    codes = distinct.mapInArrow(_hash_batches, "vec_id long, codes array<int>")
    hashed = distinct.join(codes, "vec_id").checkpoint()
    entries = hashed.select("vec_id", "label", F.size("embedding").alias("dim"), F.posexplode("codes").alias("table", "code"))
    entries = entries.select("vec_id", "table", F.xxhash64("label", "dim", "table", "code").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meeting = meeting_rows(entries.join(shared, "bucket"), "bucket", "vec_id", "n", BLOCK_ROWS)
    found = (
        meeting.join(hashed.drop("label"), "vec_id")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_link_batches(min_cosine), "src long, dst long, n long")
        .checkpoint()
    )
    counts = found.where("dst is null").groupBy(F.col("src").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("dst is not null")).withColumnRenamed("id", "vec_id")
    firsts = (
        distinct.join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    linked = usable.join(firsts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
