"""Pack document pieces into training sequences with little padding and no further splitting.

Pieces are hash-partitioned into pools of bounded size. Each pool is a representative sample of the lengths,
so it packs as tightly as the whole corpus would, apart from one partially filled sequence among thousands.
Each pool is packed within one task using branch and bound (:mod:`catalogflow.llm.bin_completion`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from catalogflow.llm.arrays import lengths_to_offsets
from catalogflow.llm.bin_completion import solve_bin_packing
from catalogflow.llm.columns import temp_column_name
from catalogflow.session import task_count
from catalogflow.storage.scratch import pin


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    pool_pieces: int = 20_000,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` by its ``length``, filling sequences contiguously from 0.

    Only the lengths are passed to the solver, which runs up to ``steps_per_piece * pool_pieces`` steps per pool.
    A pool never uses more sequences than best-fit decreasing would.

    Every row is placed exactly once, including duplicates; the order of equal-length pieces is unspecified.
    Raises ``ValueError`` if a length is null or not between 1 and ``max_tokens``. Empty input produces an empty
    result. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    row_id_col = temp_column_name()
    pieces = pin(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    total_count, valid_count = pieces.agg(
        count("*"), count_if(col("length").between(1, max_tokens))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {max_tokens}"
        )
    num_pools = total_count // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "ascending"), ("serial", "ascending")])
        bins = solve_bin_packing(
            pool["length"].to_numpy(), max_tokens, steps_per_piece * pool_pieces
        )
        lengths = np.concatenate(bins)
        counts = np.fromiter(map(len, bins), np.int64)
        bin_indices = np.repeat(np.arange(len(bins)), counts)
        pool_offsets = lengths_to_offsets(lengths)[:-1]
        length_order = np.argsort(lengths, kind="stable")
        sequence_id = bin_indices[length_order] * num_pools + pool["pool"][0].as_py()
        offset = (pool_offsets - pool_offsets[lengths_to_offsets(counts)[bin_indices]])[
            length_order
        ]
        return pa.table(
            {"serial": pool["serial"], "sequence_id": sequence_id, "offset": offset}
        )

    num_tasks = min(num_pools, task_count(pieces.sparkSession))
    assignments = pieces.select(
        pmod(xxhash64(row_id_col), lit(num_pools)), row_id_col, "length"
    ).toDF("pool", "serial", "length")
    assignments = assignments.withColumn("task", (col("pool") % num_tasks).cast("int"))
    pools = assignments.repartitionById(num_tasks, "task").groupBy("task", "pool")
    placements = pools.applyInArrow(
        pack_pool, "serial long, sequence_id long, offset long"
    )
    return pieces.join(
        placements.withColumnRenamed("serial", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
