"""Near-duplicate vectors through an inverted index with product quantisation.

Vectors lie in the list of their nearest centre; what remains after taking the centre off is
stored as one short code for each subspace. A query looks into every list that a vector close
enough could lie in, adds up table distances to the codes, and computes the exact cosine for
those that the codes can't rule out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.graph import components
from claimlens.llm.tables import written
from claimlens.sources.tables import read_table

# Vectors of a list and queries to it that one task compares at a time.
MEMBERS, QUERIES = 4_000, 4_000


@dataclass
class Index:
    """``centres`` of the lists, for each subspace its ``codes`` (subspace, code, dimension), and the
    standard deviation of a unit step along the line between each two centres, in ``steps``."""

    centres: np.ndarray
    codes: np.ndarray
    steps: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters at most, by k-means from an even choice of the points."""
    centres = points[np.unique(np.linspace(0, len(points) - 1, k).astype(int))].copy()
    for _ in range(rounds):
        near = _squares(points, centres).argmin(1)
        n = np.bincount(near, minlength=len(centres))
        total = np.stack([np.bincount(near, column, len(centres)) for column in points.T], 1)
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


def fit(sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 128) -> Index:
    """Learn centres and codes from unit vectors; dimensions that don't divide evenly are filled with zeros."""
    wide = -(-sample.shape[1] // subspaces) * subspaces
    sample = np.pad(sample, ((0, 0), (0, wide - sample.shape[1])))
    centres = _means(sample, lists)
    rest = sample - centres[_squares(sample, centres).argmin(1)]
    coded = np.stack([np.pad(c := _means(part, codes), ((0, codes - len(c)), (0, 0)), mode="edge") for part in np.split(rest, subspaces, 1)])
    return Index(centres, coded, _steps(centres, rest))


def _steps(centres: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """For each two centres, the usual part of a difference between near vectors that lies along
    the line between them, times the centres' distance.

    Differences are taken to spread like the ``rest`` that vectors have around their centres, or
    evenly over all dimensions where that gives more.
    """
    spread = rest.T @ rest
    between = centres @ (spread / max(np.trace(spread), 1e-12)) @ centres.T
    own = np.diag(between)
    uneven = np.maximum(0, own[:, None] + own - 2 * between)
    return np.sqrt(np.maximum(uneven, _squares(centres, centres) / centres.shape[1]))


def _unit(column: pa.Array, wide: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1) if len(column) else np.zeros((0, wide))
    rows = np.pad(rows, ((0, 0), (0, wide - rows.shape[1])))
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _reach(cosine: float) -> float:
    """Distance of two unit vectors with this cosine."""
    return float(np.sqrt(2 - 2 * cosine))


def similar_pairs(vectors: DataFrame, cosine: float, sample: int = 10_000, most_lists: int = 256, deviations: float = 4.0) -> DataFrame:
    """Pairs (a, b), a < b, of the ``vectors`` (key, vector) with a cosine of ``cosine`` or more.

    All vectors have one length and are neither zero nor incomplete. The index learns from at
    most ``sample`` of them, chosen by hash; all are indexed and all are queries. Lists are
    skipped if a vector within reach would have to lie ``deviations`` standard deviations off in
    their direction, as measured on the sample; codes only rule out what their known error allows. Cosines are computed in
    double precision.
    """
    spark = vectors.sparkSession
    count = vectors.count()
    chosen = vectors.orderBy(F.xxhash64("key"), "key").limit(sample).select("vector").toArrow().column("vector").combine_chunks()
    if not len(chosen):
        return vectors.select(F.col("key").alias("a"), F.col("key").alias("b"))
    points = _unit(chosen, len(chosen[0]))
    index = spark.sparkContext.broadcast(fit(points, min(most_lists, 1 + count // 500)))
    reach = _reach(cosine)

    def place(column: pa.Array) -> pa.Array:
        """List, codes, error of the codes, and lists to search, for each vector."""
        centres, codes = index.value.centres, index.value.codes
        gaps = np.sqrt(_squares(centres, centres))
        lists, coded, errors, probes = [], [], [], []
        for at in range(0, len(column), 2_000):
            rows = _unit(column.slice(at, 2_000), centres.shape[1])
            far = _squares(rows, centres)
            own = far.argmin(1)
            rest = rows - centres[own]
            parts = np.split(rest, len(codes), 1)
            code = np.stack([_squares(p, c).argmin(1) for p, c in zip(parts, codes)], 1).astype(np.uint8)
            back = np.concatenate([c[code[:, i]] for i, c in enumerate(codes)], 1)
            margin = 2 * reach * np.minimum(gaps, deviations * index.value.steps)[own]
            near = far - far[np.arange(len(rows)), own][:, None] <= margin
            lists.append(own)
            coded += [c.tobytes() for c in code]
            errors.append(np.sqrt(((rest - back) ** 2).sum(1)))
            probes += [np.flatnonzero(x) for x in near]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*lists, np.zeros(0, int)]), pa.int32()), pa.array(coded, pa.binary()), pa.array(np.concatenate([*errors, np.zeros(0)])), pa.array(probes, pa.list_(pa.int32()))],
            ["list", "codes", "error", "probes"],
        )

    placed = vectors.withColumn("p", F.arrow_udf(place, "list int, codes binary, error double, probes array<int>")("vector"))
    placed = written(placed.select("key", "vector", "p.*"), "indexed-vectors")
    # A crowded list is searched in blocks, each by a task of its own.
    members = placed.groupBy("list").agg(F.count("*").alias("members"))
    queries = placed.select(F.explode("probes").alias("list")).groupBy("list").agg(F.count("*").alias("queries"))
    blocks = members.join(queries, "list").select("list", (1 + F.floor(F.col("members") / MEMBERS)).cast("int").alias("m"), (1 + F.floor(F.col("queries") / QUERIES)).cast("int").alias("q"))
    blocks = F.broadcast(written(blocks, "list-blocks"))  # most_lists rows at most
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = placed.join(blocks, "list").withColumn("i", own("m")).withColumn("j", every("q")).select("list", "i", "j", "key", "vector", "codes", "error")
    asked = placed.select("key", "vector", F.explode("probes").alias("list")).join(blocks, "list").withColumn("j", own("q")).withColumn("i", every("m"))
    asked = asked.select("list", "i", "j", F.col("key").alias("query"), F.col("vector").alias("query_vector"))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found_a, found_b = [], []
        if len(stored) and len(asked):
            centres, tables = index.value.centres, index.value.codes
            stored = stored.combine_chunks()
            asked = asked.combine_chunks()
            vectors = _unit(stored["vector"].combine_chunks(), centres.shape[1])
            codes = np.frombuffer(b"".join(stored["codes"].to_pylist()), np.uint8).reshape(len(stored), -1)
            allowed = (reach + stored["error"].to_numpy() + 1e-6) ** 2
            keys, others = np.array(stored["key"].to_pylist(), object), np.array(asked["query"].to_pylist(), object)
            centre = centres[stored["list"][0].as_py()]
            column = asked["query_vector"].combine_chunks()
            for at in range(0, len(asked), 500):
                rows = _unit(column.slice(at, 500), len(centre))
                far = np.zeros((len(rows), len(stored)), np.float32)
                for i, part in enumerate(np.split(rows - centre, len(tables), 1)):
                    far += _squares(part, tables[i]).astype(np.float32)[:, codes[:, i]]
                q, s = np.nonzero(far <= allowed)
                exact = np.einsum("ij,ij->i", rows[q], vectors[s]) >= cosine
                found_a.append(others[at + q[exact]])
                found_b.append(keys[s[exact]])
        a, b = (np.concatenate([*x, np.zeros(0, object)]) for x in (found_a, found_b))
        different = a != b
        return pa.table({"a": pa.array(a[different], pa.binary()), "b": pa.array(b[different], pa.binary())})

    group = ["list", "i", "j"]
    found = stored.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(search, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and components for each row of ``vectors`` (vec_id, embedding).

    Returns vec_id, n_links (other rows with a cosine of at least ``cosine``), component_id (the
    smallest vec_id reachable through links, its own included) and kept, whether that is its own.
    Equal vectors are compared once and count as often as they occur. Vectors of different lengths
    have no cosine, so each length has an index of its own. A vector that is NULL, empty or zero, or
    has a NULL or non-finite component links with nothing. An empty table gives an empty result.
    """
    hashed = [F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0") for seed in (1, 2)]
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.unhex(F.concat(*hashed))).alias("key"), F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
    rows = written(rows.withColumn("size", F.size("vector")), "vectors")
    ids = rows.select("vec_id", "key")
    distinct = rows.where("key is not null").groupBy("key", "size").agg(F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("least"))
    distinct = written(distinct, "distinct-vectors")
    # One length for each model that made vectors.
    lengths = [r["size"] for r in distinct.select("size").distinct().orderBy("size").collect()]
    found = [similar_pairs(distinct.where(F.col("size") == n).select("key", "vector"), cosine) for n in lengths]
    none = distinct.where("false").select(F.col("key").alias("a"), F.col("key").alias("b"))
    pairs = written(reduce(DataFrame.unionAll, found, none), "similar-pairs")
    times = distinct.select(F.col("key").alias("b"), "n")
    linked = pairs.union(pairs.select("b", "a")).join(times, "b").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    member = distinct.select("key", "n", "least").join(components(pairs).withColumnRenamed("node", "key"), "key", "left")
    member = written(member.withColumn("component", F.coalesce("component", "key")), "vector-members")
    smallest = written(member.groupBy("component").agg(F.min("least").alias("component_id")), "vector-components")
    result = member.join(smallest, "component").join(linked, "key", "left").select("key", "component_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    joined = ids.join(written(result, "vector-links"), "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, components and representatives of all embeddings, whatever their labels."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
