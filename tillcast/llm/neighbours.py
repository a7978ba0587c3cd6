"""Approximate nearest-neighbour search by inner product, using a distributed kd-tree.

The top of the tree is fitted on a bounded sample and partitions the projected space into regions. Each vector is
assigned to a region, and oversized regions, such as those with many duplicates, are split into several shards.
The rest of the tree is built per shard, inside the task that searches it.

A query first searches one shard of its nearest region. Those results bound its search radius, and a second
pass searches only the shards whose region lies within that radius.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.batches import lengths_to_offsets, concat_ranges
from tillcast.llm.kd_tree import KdTree, box_distances
from tillcast.llm.projected_search import Projection, Shard
from tillcast.operators.skew import join_lookup
from tillcast.session import checkpoint_dataframe, get_parallelism

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SHARD_RESULT_SCHEMA = "vec_id long, vector array<double>, floor double, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for nearest-neighbour search.

    ``dimensions``   number of random projections per vector
    ``confidence``   minimum probability of finding each true neighbour
    ``shard_rows``   number of indexed vectors a task holds in memory at once
    ``block_rows``   number of queries a task runs against a shard
    ``max_regions``  maximum leaves in the shared partition tree; one bounding box is collected per leaf
    ``max_sample``   maximum projected points collected to fit the partition tree
    """

    dimensions: int = 12
    confidence: float = 0.98
    shard_rows: int = 16_384
    block_rows: int = 1024
    max_regions: int = 4096
    max_sample: int = 65_536
    seed: int = 0


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one double-precision ``vector`` per ``vec_id``. Null, NaN or infinite components fail the norm check."""
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & (_squared_norm() > 0)
        & (_squared_norm() < math.inf)
    )
    return checkpoint_dataframe(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _Regions:
    """Each region's bounding box in the projected space and its shard count."""

    lows: np.ndarray
    highs: np.ndarray
    n_shards: np.ndarray

    def shards_for(
        self, point: np.ndarray, vec_id: int, radius_sq: float | None
    ) -> np.ndarray:
        """Return the query's initial shard if ``radius_sq`` is None, otherwise all other shards within the radius."""
        distances = box_distances(self.lows, self.highs, point)
        offsets = lengths_to_offsets(self.n_shards)[:-1]
        nearest_region = distances.argmin()
        initial_shard = (
            offsets[nearest_region] + hash((vec_id,)) % self.n_shards[nearest_region]
        )
        if radius_sq is None:
            return np.array([initial_shard])
        shards = concat_ranges(
            offsets[distances <= radius_sq], self.n_shards[distances <= radius_sq]
        )
        return shards[shards != initial_shard]


def _project_vectors(
    vectors: DataFrame, projection: Projection, partition_tree: KdTree
) -> DataFrame:
    @F.arrow_udf("point array<double>, region long")
    def project_batch(batch: pa.Array) -> pa.Array:
        points = projection.of_stored(_to_padded_matrix(batch, projection.width))
        fields = [
            pa.array(list(points), pa.list_(pa.float64())),
            partition_tree.leaf_of(points),
        ]
        return pa.StructArray.from_arrays(fields, ["point", "region"])

    return vectors.select("*", F.inline(F.array(project_batch("vector"))))


def _fit_partition_tree(
    vectors: DataFrame, n_vectors: int, projection: Projection, settings: SearchSettings
) -> KdTree:
    target_regions = min(
        2 * math.ceil(n_vectors / settings.shard_rows) - 1, settings.max_regions
    )
    sample_size = min(256 * target_regions, settings.max_sample)
    sample_hash = F.xxhash64("vec_id", F.lit(settings.seed))
    # Downsample first; otherwise every partition would send a full sample to the task that applies the limit.
    downsampled = vectors.filter(
        F.pmod(sample_hash, F.lit(n_vectors)) < 2 * sample_size + 100
    )
    sample = downsampled.orderBy(sample_hash).limit(sample_size)
    single_leaf_tree = KdTree(np.zeros((1, settings.dimensions)), 0)
    points = (
        _project_vectors(sample, projection, single_leaf_tree)
        .select("vec_id", "point")
        .toArrow()
        .sort_by("vec_id")["point"]
    )
    return KdTree(
        _to_padded_matrix(points, settings.dimensions),
        min(target_regions, len(points)).bit_length() - 1,
    )


def _build_index(
    projected: DataFrame, settings: SearchSettings
) -> tuple[DataFrame, _Regions]:
    """Assign each vector a ``shard`` and return the sharded vectors and the non-empty regions."""
    coordinates = [F.col("point")[axis] for axis in range(settings.dimensions)]
    boxes = (
        projected.groupBy("region")
        .agg(
            F.array(*map(F.min, coordinates)).alias("low"),
            F.array(*map(F.max, coordinates)).alias("high"),
            F.ceil(F.count("*") / settings.shard_rows).alias("n_shards"),
        )
        .toArrow()
        .sort_by("region")
    )
    n_shards = boxes["n_shards"].to_numpy()
    layout = pa.table(
        {
            "region": boxes["region"],
            "n_shards": n_shards,
            "first_shard": lengths_to_offsets(n_shards)[:-1],
        }
    )
    shard = F.col("first_shard") + F.pmod(F.xxhash64("vec_id"), F.col("n_shards"))
    index = projected.join(
        F.broadcast(projected.sparkSession.createDataFrame(layout)), "region"
    )
    lows, highs = (
        _to_padded_matrix(boxes[bound], settings.dimensions)
        for bound in ("low", "high")
    )
    return index.select(shard.alias("shard"), "vec_id", "vector"), _Regions(
        lows, highs, n_shards
    )


def _route_queries(
    queries: DataFrame, regions: _Regions, projection: Projection, is_first_pass: bool
) -> DataFrame:
    """Emit one (``vec_id``, ``vector``, ``floor``) row for each ``shard`` a query searches in this pass."""

    @F.arrow_udf("array<long>")
    def select_shards(
        ids: pa.Array, vectors: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        shard_ids = [
            regions.shards_for(
                projection.of_query(query),
                vec_id,
                None if is_first_pass else projection.reach(query, min_score),
            )
            for vec_id, query, min_score in zip(
                ids.to_pylist(),
                _to_padded_matrix(vectors, projection.width),
                min_scores.to_pylist(),
            )
        ]
        return pa.array(shard_ids, pa.list_(pa.int64()))

    return queries.select(
        "vec_id",
        "vector",
        "floor",
        F.explode(select_shards("vec_id", "vector", "floor")).alias("shard"),
    )


def _search_shards(
    routed_queries: DataFrame,
    index: DataFrame,
    projection: Projection,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Run the routed queries in blocks, replicating each shard once per block. ``floor`` is the k-th best score."""

    def search_block(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        results = []
        if len(queries) and len(vectors):
            shard = Shard(
                vectors["vec_id"].to_numpy(),
                _to_padded_matrix(vectors["vector"], projection.width),
                projection,
            )
            query_ids = queries["vec_id"].to_pylist()
            min_scores = queries["floor"].to_pylist()
            for query, query_id, min_score in zip(
                _to_padded_matrix(queries["vector"], projection.width),
                query_ids,
                min_scores,
            ):
                results.append(shard.search(query, query_id, k, min_score)[:2])
        results = results or [([], [])] * len(queries)
        return pa.table(
            {
                "vec_id": queries["vec_id"],
                "vector": queries["vector"],
                "floor": pa.array(
                    [
                        scores[-1] if len(scores) == k else -math.inf
                        for _, scores in results
                    ],
                    pa.float64(),
                ),
                "ids": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
                "scores": pa.array(
                    [scores for _, scores in results], pa.list_(pa.float64())
                ),
            }
        )

    block_counts = checkpoint_dataframe(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks")
        )
    )
    query_blocks = join_lookup(
        routed_queries, block_counts, ["shard"], ["vec_id"]
    ).select(
        "shard",
        F.pmod(F.hash("vec_id"), F.col("n_blocks")).alias("block"),
        "vec_id",
        "vector",
        "floor",
    )
    shard_replicas = join_lookup(index, block_counts, ["shard"], ["vec_id"]).select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"),
        "vec_id",
        "vector",
    )
    # Each (shard, block) group is small but compute-heavy, so AQE must not coalesce partitions by size.
    n_partitions = get_parallelism(routed_queries.sparkSession)
    query_blocks, shard_replicas = (
        df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
        for df in (query_blocks, shard_replicas)
    )
    return query_blocks.cogroup(shard_replicas).applyInArrow(
        search_block, _SHARD_RESULT_SCHEMA
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return (``query_id``, ``rank``, ``vec_id``, ``score``) for the top ``k`` inner products found per query.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id. Scores are exact, in
    double precision, and ties go to the smaller id. With ``k`` candidates or fewer, all are returned.

    Rows with a null id are ignored, as are vectors that are null, zero, or contain a null or non-finite value.
    Ids are deduplicated by keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if k < 1 or not 0 < settings.confidence < 1:
        raise ValueError("k must be at least 1, and the confidence between 0 and 1.")
    vectors = _get_valid_vectors(embeddings)
    queries = _get_valid_vectors(queries)
    n_vectors, width, max_squared_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(_squared_norm())
    ).first()
    query_width = queries.agg(F.max(F.size("vector"))).first()[0]
    if not n_vectors or not query_width:
        return embeddings.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    projection = Projection.draw(
        max(width, query_width),
        math.sqrt(max_squared_norm),
        settings.dimensions,
        settings.confidence,
        settings.seed,
    )
    projected = checkpoint_dataframe(
        _project_vectors(
            vectors,
            projection,
            _fit_partition_tree(vectors, n_vectors, projection, settings),
        )
    )
    index, regions = _build_index(projected, settings)

    def run_search_pass(pass_queries: DataFrame, is_first_pass: bool) -> DataFrame:
        return _search_shards(
            _route_queries(pass_queries, regions, projection, is_first_pass),
            index,
            projection,
            k,
            settings.block_rows,
        )

    initial_results = checkpoint_dataframe(
        run_search_pass(
            queries.withColumn("floor", F.lit(-math.inf)), is_first_pass=True
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        initial_results.union(run_search_pass(initial_results, is_first_pass=False))
        .select(
            F.col("vec_id").alias("query_id"),
            F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score"),
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
