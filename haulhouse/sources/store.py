"""A directory of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place deletes the old table before the new one exists, and cannot update a table
that the same job reads. Every write therefore goes to a new folder, ``<root>/<table>/part=<n>``, and a
manifest in ``<root>/_commits`` lists the folders that make up each table. A job that fails before committing
leaves the tables unchanged, and no files are ever deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from haulhouse.model.table import Tables
from haulhouse.operators.combine import run_in_parallel, matching
from haulhouse.session import bounded_memory
from haulhouse.sources.buckets import BucketSpec, read_bucketed, write_bucketed
from haulhouse.sources.files import Folder
from haulhouse.sources.scratch import releasing_scratch, create_scratch_folder

MAX_FOLDERS = 8

# Only broadcast tombstones for upserts up to this total size, even if the reader's broadcast threshold is higher.
_SMALL_CHANGE_BYTES = 256 * 1024

_PART_COLUMN = "part"
_TOMBSTONE_COLUMN = "_retires"


class UnfinishedJobError(RuntimeError):
    """Raised when a write is blocked by the draft commits of another, unfinished job."""


@dataclass
class _Layout:
    """An output's storage layout. Tables have a ``schema``; ``upserts`` lists the parts with tombstones on ``key``."""

    schema: dict | None = None
    partition_by: Sequence[str] = ()
    buckets: BucketSpec | None = None
    parts: list[int] = field(default_factory=list)
    upserts: list[int] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class Store(Mapping[str, DataFrame]):
    """The tables under ``root`` as of the latest commit, plus this instance's uncommitted writes.

    ``version`` is the number of commits. ``notes`` holds job progress committed with the tables, such as the last
    processed batch ID. Draft commits are durable but visible only to a store opened with ``drafts=True``. While
    the latest commit is a draft, other stores cannot commit, since that would supersede the unfinished work.
    """

    def __init__(self, spark: SparkSession, root: str, *, drafts: bool = False):
        self.spark = spark
        self.root = root
        self._commits = Folder(spark, f"{root}/_commits")
        self._sees_drafts = drafts
        self._open_last_commit()

    # Reading

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._layouts and self._layouts[name].schema is not None

    def __iter__(self) -> Iterator[str]:
        return iter([name for name in self.outputs() if name in self])

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` on all its columns. A small key set needs a table scan but no shuffle."""
        return self._read(name, lambda df: matching(df, keys_df, *keys_df.columns))

    def outputs(self) -> list[str]:
        """Return the names of all tables and of outputs created with :meth:`new_folder`."""
        return sorted(self._layouts)

    def folders(self, name: str) -> list[str]:
        """Return an output's folders. After a replace or a compaction, a table is one plain Parquet folder."""
        return [self._folder(name, part) for part in self._layouts[name].parts]

    def superseded_folders(self) -> list[str]:
        """Return the folders from earlier versions of the outputs, for a retention job to delete."""
        return [
            self._folder(name, part)
            for name, layout in self._layouts.items()
            for part in sorted(self._written_parts(name))
            if part < layout.parts[0]
        ]

    # Writing. Changes are not durable until the next commit.

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table.

        After an append or upsert, reads cannot use ``buckets`` until the table is compacted.
        """
        if partition_by and buckets:
            raise ValueError("A table is either partitioned or bucketed.")
        self._layouts[name] = _Layout(df.schema.jsonValue(), partition_by, buckets)
        self._write(name, df)
        return self[name]

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` by column name, creating the table if needed, and return only the newly stored rows."""
        self._layouts.setdefault(name, _Layout(df.schema.jsonValue(), partition_by))
        part = self._write(name, self._aligned(name, df))
        return self._scan(name, [part]).select(self._schema(name).names)

    def upsert(self, name: str, df: DataFrame, keys_df: DataFrame) -> None:
        """Tombstone the stored rows matching ``keys_df`` on all its columns, then insert ``df``.

        This is merge-on-read: only the delta is written, regardless of table size. Readers drop the
        tombstoned rows with one anti-join until compaction merges the changes.
        """
        if name not in self:
            self.replace(name, df)
            return
        layout = self._layouts[name]
        if layout.key not in ([], keys_df.columns):
            raise ValueError(
                f"{name} is upserted by {layout.key}, not by {keys_df.columns}"
            )
        layout.key = keys_df.columns
        layout.upserts.append(
            self._write(name, _with_tombstones(self._aligned(name, df), keys_df))
        )

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df`` with an :meth:`upsert` that inserts nothing."""
        self.upsert(name, self[name].limit(0), keys_df)

    def compact(self, name: str) -> None:
        """Rewrite a table and its accumulated appends and upserts into a single folder."""
        layout = self._layouts[name]
        if len(layout.parts) > 1:
            df = (
                self[name]
                if layout.buckets
                else self[name].hint("rebalance", *layout.partition_by)
            )
            self.replace(name, df, layout.partition_by, layout.buckets)

    def new_folder(self, name: str) -> str:
        """Allocate a path for the next version of an output that the caller writes in its own format."""
        self._layouts[name] = _Layout(parts=[self._next_part(name)])
        return self.folders(name)[0]

    def clear(self) -> None:
        """Reset the store to have no outputs or notes."""
        self.notes, self._layouts, self._opened = {}, {}, {}

    # Committing

    def commit(self, *, draft: bool = False, **notes: Any) -> None:
        """Atomically commit all pending writes together with ``notes``."""
        self._refuse_to_bury_drafts()
        self.notes.update(notes)
        outputs = {name: asdict(layout) for name, layout in self._layouts.items()}
        manifest = json.dumps({"draft": draft, "notes": self.notes, "outputs": outputs})
        self._commits.create(f"{self.version + 1}.json", manifest.encode())
        self.version += 1

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes on success. Roll back on failure, so that the block is safe to retry."""
        self._refuse_to_bury_drafts()
        try:
            yield
            self.commit()
        except BaseException:
            self._open_last_commit()
            raise

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Run a transaction for a recurring job, cleaning up scratch files and limiting the folders per table."""
        with bounded_memory(self.spark), releasing_scratch(), self.transaction():
            yield
            self._limit_folders()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own commit and return the stored table."""
        with self.transaction():
            return self.replace(name, df)

    def save_copies(self, tables: Tables, names: Iterable[str]) -> None:
        """Replace the named tables with copies of those in ``tables``, in one commit."""
        with self.transaction():
            run_in_parallel(
                self.spark, lambda name: self.replace(name, tables[name]), names
            )

    def _refuse_to_bury_drafts(self) -> None:
        if self._skipped_drafts:
            raise UnfinishedJobError(
                f"A refresh of {self.root} has stopped half-way. Resume it or start it again first."
            )

    def _open_last_commit(self) -> None:
        self.version = _find_last_used_number(
            lambda version: self._commits.holds(f"{version}.json")
        )
        commits = (
            json.loads(self._commits.read_text(f"{v}.json"))
            for v in range(self.version, 0, -1)
        )
        visible = (
            (skipped, commit)
            for skipped, commit in enumerate(commits)
            if self._sees_drafts or not commit["draft"]
        )
        self._skipped_drafts, current = next(visible, (self.version, {}))
        self.notes: dict[str, Any] = current.get("notes", {})
        self._layouts = {
            name: _Layout(**layout)
            for name, layout in current.get("outputs", {}).items()
        }
        self._opened: dict[str, DataFrame] = {}

    def _read(
        self,
        name: str,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        skip: int = 0,
    ) -> DataFrame:
        """Read the live rows, skipping the first ``skip`` parts. ``prefilter`` runs before tombstones are applied."""
        layout = self._layouts[name]
        parts = layout.parts[skip:]
        if layout.buckets and len(layout.parts) == 1:
            df = read_bucketed(
                self.spark, self.folders(name)[0], self._schema(name), layout.buckets
            )
        else:
            df = self._scan(name, parts)
        df = prefilter(df) if prefilter else df
        if upserts := [part for part in layout.upserts if part in parts]:
            tombstones = self._scan(name, upserts).filter(_TOMBSTONE_COLUMN)
            if (
                sum(
                    Folder(self.spark, self._folder(name, part)).size()
                    for part in upserts
                )
                > _SMALL_CHANGE_BYTES
            ):
                # A shuffle hash join holds only one partition of tombstones per task and avoids sorting the table.
                tombstones = tombstones.hint("shuffle_hash")
            superseded = [df[c].eqNullSafe(tombstones[c]) for c in layout.key] + [
                tombstones[_PART_COLUMN] > df[_PART_COLUMN]
            ]
            df = df.filter(F.isnull(_TOMBSTONE_COLUMN)).join(
                tombstones, superseded, "left_anti"
            )
        return df.select(self._schema(name).names)

    def _limit_folders(self) -> None:
        """Compact the newest folders of each table that has more than ``MAX_FOLDERS``.

        Compaction is size-tiered: an older folder is rewritten only once the newer ones total half its size. This
        avoids rewriting the whole table in every batch and bounds the ratio of tombstoned rows to live rows.
        """
        for name in [
            name for name in self if len(self._layouts[name].parts) > MAX_FOLDERS
        ]:
            sizes = [Folder(self.spark, folder).size() for folder in self.folders(name)]
            candidate_indices = (
                i for i in range(len(sizes) - 2) if sizes[i] <= 2 * sum(sizes[i + 1 :])
            )
            self._fold(name, kept=next(candidate_indices, len(sizes) - 2))

    def _fold(self, name: str, kept: int) -> None:
        """Compact all parts after the first ``kept`` into one, preserving their tombstones for the earlier parts."""
        if not kept:
            self.compact(name)
            return
        layout = self._layouts[name]
        df = self._read(name, skip=kept)
        compacted_upserts = [
            part for part in layout.upserts if part in layout.parts[kept:]
        ]
        if compacted_upserts:
            keys_df = (
                self._scan(name, compacted_upserts)
                .filter(_TOMBSTONE_COLUMN)
                .select(layout.key)
                .distinct()
            )
            df = _with_tombstones(df, keys_df)
        layout.parts = layout.parts[:kept]
        part = self._write(name, df.hint("rebalance", *layout.partition_by))
        layout.upserts = [p for p in layout.upserts if p in layout.parts] + (
            [part] if compacted_upserts else []
        )

    def _scan(self, name: str, parts: list[int]) -> DataFrame:
        schema = (
            self._schema(name)
            .add(_TOMBSTONE_COLUMN, BooleanType())
            .add(_PART_COLUMN, IntegerType())
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*(self._folder(name, part) for part in parts))

    def _write(self, name: str, df: DataFrame) -> int:
        layout = self._layouts[name]
        part = self._next_part(name)
        if layout.buckets and not layout.parts:
            write_bucketed(df, self._folder(name, part), layout.buckets)
        else:
            df.write.parquet(
                self._folder(name, part), partitionBy=list(layout.partition_by) or None
            )
        layout.parts.append(part)
        self._opened.pop(name, None)
        return part

    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        stored_dtypes = {
            column.name: column.dataType.simpleString() for column in self._schema(name)
        }
        if dict(df.dtypes) != stored_dtypes:
            raise ValueError(
                f"{name} has columns {stored_dtypes}, not {dict(df.dtypes)}"
            )
        return df if df.columns == list(stored_dtypes) else df.select(*stored_dtypes)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._layouts[name].schema)

    def _folder(self, name: str, part: int) -> str:
        return f"{self.root}/{name}/{_PART_COLUMN}={part}"

    def _written_parts(self, name: str) -> list[int]:
        entries = (
            entry.partition("=")
            for entry in Folder(self.spark, f"{self.root}/{name}").names()
        )
        return [int(number) for prefix, _, number in entries if prefix == _PART_COLUMN]

    def _next_part(self, name: str) -> int:
        """Return the next part number, counting uncommitted folders so that a failed job's folder is never reused."""
        return max(self._written_parts(name), default=0) + 1


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store on shared storage that is removed when the application ends."""
    return Store(spark, create_scratch_folder(spark, "store"))


def _with_tombstones(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.unionByName(
        keys_df.withColumn(_TOMBSTONE_COLUMN, F.lit(True)), allowMissingColumns=True
    )


def _find_last_used_number(is_used: Callable[[int], bool]) -> int:
    """Find the last used number in the sequence 1, 2, 3, ... by exponential search. Return 0 if none is used."""
    low, high = 0, 1
    while is_used(high):
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if is_used(middle) else (low, middle)
    return low
