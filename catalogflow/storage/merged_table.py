"""A partitioned merge-on-read Parquet table that is updated in numbered batches and stays readable after a crash.

Plain Parquet cannot be updated in place, so each batch adds a folder to the partitions it affects and leaves
the rest untouched. Readers merge a partition's folders. Once a partition has accumulated enough folders, the
next batch that affects it compacts them. A batch is committed when a small commit file lists its folders.
Folders and commit files are reused as ring buffers, so superseded ones are overwritten and storage stays bounded.

Only one writer is supported at a time. A reader's snapshot stays valid for at least ``batches_per_copy`` batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, from_json, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from catalogflow.errors import NoDatasetError
from catalogflow.storage import files
from catalogflow.storage.datasets import overwrite_partitions, read_partitions

NUM_BUCKETS = 16

_PART = "part"
_SLOT = "slot"
_RECORDS = "_batches"


def assign_bucket(key: str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Return a hash bucket for partitioning tables keyed by ID. Multiple tasks can read and write each bucket."""
    return pmod(xxhash64(key), lit(num_buckets))


class _TableState(NamedTuple):
    """Table state after a commit, including each partition's active slots (folders), oldest first."""

    commits: int
    batch: int
    schema: dict | None
    slots: dict[str, list[int]]


class MergedTable:
    """A merge-on-read table. ``merge`` must reduce rows to one per key, with the same result regardless of batching.

    ``partition`` is an integer or date expression derived from the key, such as :func:`assign_bucket`. It must be
    non-null, have low cardinality, and stay the same for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        batches_per_copy: int = 16,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.merge = merge
        self.batches_per_copy = batches_per_copy
        self.partition = (lit(0) if partition is None else partition).cast("string")

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 for a new table."""
        return self._state().batch

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, read only the partitions that its rows belong to."""
        state = self._state()
        if state.schema is None:
            raise NoDatasetError(f"nothing has been stored in {self.path}")
        partitions = (
            state.slots if near is None else state.slots.keys() & self._parts_of(near)
        )
        df = self._scan(state, partitions)
        return (
            self.merge(df)
            if any(len(state.slots[part]) > 1 for part in partitions)
            else df
        )

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Commit a batch, using the next ID by default. IDs at or below the last committed ID are ignored."""
        state = self._state()
        batch_id = state.batch + 1 if batch_id is None else batch_id
        if batch_id <= state.batch:
            return
        active_slots = {part: state.slots.get(part, []) for part in self._parts_of(df)}
        next_slots = {
            part: (slots[-1] + 1) % (2 * self.batches_per_copy) if slots else 0
            for part, slots in active_slots.items()
        }
        to_compact = {
            part
            for part, slots in active_slots.items()
            if len(slots) >= self.batches_per_copy
        }
        merged_df = self.merge(
            self._scan(state, to_compact).unionByName(df) if to_compact else df
        )
        slot = from_json(lit(json.dumps(next_slots)), "map<string,int>")[self.partition]
        output_df = merged_df.withColumns({_PART: self.partition, _SLOT: slot})
        overwrite_partitions(
            output_df.hint("rebalance", _PART), self.path, _PART, _SLOT
        )

        slots = {
            part: (
                [next_slots[part]] if part in to_compact else [*slots, next_slots[part]]
            )
            for part, slots in active_slots.items()
        }
        state = _TableState(
            state.commits + 1,
            batch_id,
            merged_df.schema.jsonValue(),
            state.slots | slots,
        )
        files.write_text(
            self.spark,
            files.join(self.path, _RECORDS, f"{state.commits % 2}.json"),
            json.dumps(state),
        )

    def _parts_of(self, df: DataFrame) -> set[str]:
        return set(df.agg(collect_set(self.partition)).first()[0])

    def _state(self) -> _TableState:
        """Load the state from the newer of the two commit files, ignoring any truncated by an interrupted write."""
        states = [_TableState(0, -1, None, {})]
        for commit_file in files.list_entries(
            self.spark, self.path, f"{_RECORDS}/*.json"
        ):
            with suppress(json.JSONDecodeError):
                states.append(
                    _TableState(
                        *json.loads(
                            files.read_text(
                                self.spark, files.join(self.path, commit_file)
                            )
                        )
                    )
                )
        return max(states, key=lambda state: state.commits)

    def _scan(self, state: _TableState, partitions: Iterable[str]) -> DataFrame:
        folders = [
            f"{_PART}={part}/{_SLOT}={slot}"
            for part in partitions
            for slot in state.slots[part]
        ]
        return read_partitions(
            self.spark, self.path, folders, StructType.fromJson(state.schema)
        )
