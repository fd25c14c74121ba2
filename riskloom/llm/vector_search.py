"""Exact top-k inner product search over a table of vector approximation (VA) files.

Vectors are hash-partitioned into files of bounded size, and queries into blocks. Each task searches one shard of files
for one query block and emits k rows per query, so nothing is broadcast or collected to the driver.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from riskloom.functions.numbers import is_true
from riskloom.llm.approximations import COLUMNS, ApproximationFile, Matches
from riskloom.llm.arrays import expand_ranges
from riskloom.operators.versions import first_rows
from riskloom.schema import arrow_schema, to_ddl
from riskloom.session import checkpoint_to_parquet

COMPONENTS_PER_FILE = 1 << 20
FILES_PER_SHARD = 16

# Each task computes score bounds in batches of this many query-vector pairs.
_MAX_PAIRS_PER_BATCH = 1 << 20
# Products of doubles below this magnitude cannot overflow.
_MAX_COMPONENT = 1e140
_FILE_COLUMNS = {"file": "bigint", **COLUMNS}


def quantize_vector(vector: Column | str, steps_per_unit: int) -> Column:
    """Scale each component by ``steps_per_unit`` and round down. Return null if any is null, infinite or NaN."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(vector, lambda x: floor(x.cast("double") * steps_per_unit))
    )


def _filter_valid_vectors(vectors_df: DataFrame, element_type: str) -> DataFrame:
    is_bounded = forall("embedding", lambda x: F.abs(x.cast("double")) < _MAX_COMPONENT)
    valid_df = (
        vectors_df.select(col("vec_id").cast("long"), "embedding")
        .where(is_true(is_bounded))
        .dropna(subset="vec_id")
    )
    return valid_df.withColumn(
        "embedding", col("embedding").cast(f"array<{element_type}>")
    ).distinct()


def _assign_partitions(
    df: DataFrame, partition_col: str, components_per_partition: int
) -> tuple[DataFrame, int]:
    """Checkpoint the vectors and add a hash partition id. Return the DataFrame and the number of partitions."""
    df = checkpoint_to_parquet(df, "vectors")
    num_partitions = math.ceil(
        (df.agg(F.sum(size("embedding") + 1)).first()[0] or 1)
        / components_per_partition
    )
    return (
        df.withColumn(
            partition_col, pmod(xxhash64("vec_id", "embedding"), lit(num_partitions))
        ),
        num_partitions,
    )


def _to_matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dims`` components."""
    list_array = vectors.combine_chunks()
    offsets = list_array.offsets.to_numpy()
    values = list_array.values.to_numpy()
    row_indices, value_indices = expand_ranges(
        offsets[:-1], np.minimum(offsets[1:], offsets[:-1].astype(np.int64) + dims)
    )
    matrix = np.zeros((len(list_array), dims), values.dtype)
    matrix[row_indices, value_indices - offsets[row_indices]] = values[value_indices]
    return matrix


def search_shard(
    files: Iterable[ApproximationFile], queries: pa.Table, k: int, skip_own: bool = True
) -> Matches:
    """Return the top ``k`` matches per query across several files.

    Each query's current k-th score is the pruning threshold for the next file, so later files need fewer exact reads.
    """
    query_ids = queries["vec_id"].to_numpy()
    vectors = queries["embedding"]
    top_k = Matches.none(vectors.type.value_type.to_pandas_dtype())
    for file in files:
        thresholds = top_k.kth_scores(len(query_ids), k)
        batch_size = max(_MAX_PAIRS_PER_BATCH // sum(file.exact.shape), 1)
        candidates = []
        for start in range(0, len(query_ids), batch_size):
            batch = slice(start, start + batch_size)
            excluded_ids = query_ids[batch] if skip_own else None
            matches = file.search(
                _to_matrix(vectors[batch], file.exact.shape[1]),
                k,
                excluded_ids,
                thresholds[batch],
            )
            candidates.append(replace(matches, queries=matches.queries + start))
        top_k = top_k.merged(candidates, k)
    return top_k


def _search_shard_to_table(
    shard: pa.Table, queries: pa.Table, k: int, skip_own: bool, schema: pa.Schema
) -> pa.Table:
    files = (
        ApproximationFile.from_record(shard.slice(i, 1).to_pylist()[0])
        for i in range(len(shard))
    )
    top_k = search_shard(files, queries, k, skip_own)
    return pa.table(
        [queries["vec_id"].to_numpy()[top_k.queries], top_k.ids, top_k.scores],
        schema=schema,
    )


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as approximation files. ``kind`` is the SQL type of the components and scores."""

    files: DataFrame
    count: int
    kind: str

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        bits: int = 6,
        file_components: int = COMPONENTS_PER_FILE,
    ) -> "VectorIndex":
        """Index each row's ``embedding`` by its ``vec_id``, using 1 to 8 ``bits`` per component.

        Integer vectors are scored exactly, saturating at the limits of a long. Other vectors are scored as doubles.
        A row is dropped if its id or vector is null, or if a component is null, NaN or at least 1e140 in magnitude.
        Rows are deduplicated, and shorter vectors are treated as zero-padded. Other columns are ignored, and empty
        input produces an empty index. ``bits`` and ``file_components`` affect search cost but not results.
        """
        if not 1 <= bits <= 8:
            raise ValueError("a component is approximated by 1 to 8 bits")
        is_integral = isinstance(
            vectors_df.select("embedding").schema[0].dataType.elementType, IntegralType
        )
        element_type = "bigint" if is_integral else "double"
        schema = arrow_schema(_FILE_COLUMNS)

        def build_file(key: tuple, table: pa.Table) -> pa.Table:
            file = ApproximationFile.of(
                table["vec_id"].to_numpy(),
                _to_matrix(table["embedding"], key[1].as_py()),
                bits,
            )
            return pa.Table.from_pylist(
                [{"file": key[0].as_py(), **file.to_record()}], schema
            )

        partitioned_df, num_files = _assign_partitions(
            _filter_valid_vectors(vectors_df, element_type), "file", file_components
        )
        grouped = partitioned_df.withColumn("dims", size("embedding")).groupBy(
            "file", "dims"
        )
        return cls(
            checkpoint_to_parquet(
                grouped.applyInArrow(build_file, to_ddl(_FILE_COLUMNS)),
                "approximations",
            ),
            num_files,
            element_type,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        skip_own: bool = True,
        block_components: int = COMPONENTS_PER_FILE,
        files_per_shard: int = FILES_PER_SHARD,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries have the same columns and validation rules as the indexed rows. Query vectors with the same id share
        one ranking. With ``skip_own``, matches on the query's own id are excluded. Ties are broken by ascending id.

        Each task holds one query block and at most ``files_per_shard`` files, or fewer if that improves
        parallelism. Neither limit affects the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        output_types = {"query_id": "bigint", "vec_id": "bigint", "score": self.kind}
        schema = arrow_schema(output_types)
        query_blocks_df, num_blocks = _assign_partitions(
            _filter_valid_vectors(queries_df, self.kind), "block", block_components
        )
        shuffle_partitions = int(
            queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_shards = max(
            math.ceil(self.count / files_per_shard),
            min(self.count, math.ceil(shuffle_partitions / num_blocks)),
        )
        sharded_df = self.files.withColumn("shelf", col("file") % num_shards)

        def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
            replica_ids = sequence(lit(0).cast("long"), lit(num_replicas - 1))
            return df.withColumn(replica_col, explode(replica_ids)).groupBy(
                "shelf", "block"
            )

        cogrouped = replicate_and_group(sharded_df, "block", num_blocks).cogroup(
            replicate_and_group(query_blocks_df, "shelf", num_shards)
        )
        matches_df = cogrouped.applyInArrow(
            lambda shard, block: _search_shard_to_table(
                shard, block, k, skip_own, schema
            ),
            to_ddl(output_types),
        )
        ranked_df = first_rows(
            matches_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")
