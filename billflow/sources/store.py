"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A commit publishes a small JSON manifest of the folders that make
up each table, and readers use the latest manifest or an earlier one, so an incomplete write is
invisible and safe to retry. Nothing is overwritten or deleted. A store supports one writer at a
time; a concurrent writer fails on commit.

Column updates are merge-on-read and do not rewrite the table. The new values are written by key to
an update log, partitioned and bucketed like their rows, and joined in at read time. A month
partition is compacted only once its updates are a large fraction of its rows.
"""

from __future__ import annotations

import copy
import itertools
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.money import IS_EXPENSE, MONEY
from billflow.operators.joins import (
    MAX_INLINE_KEYS,
    get_broadcast_threshold,
    lookup_by_id,
    lookup_packed,
    prefilter_scan,
)
from billflow.schemas import (
    CATEGORIES,
    CATEGORY_TRAIL,
    FACT_KEYS,
    FACTS,
    MERCHANTS,
    Table,
)
from billflow.sources.editions import get_version_path, get_latest_version, publish_text
from billflow.sources.filesystem import Location
from billflow.sources.layout import (
    UNPARTITIONED,
    LookupKeys,
    to_storage_table,
    choose_bucket_count,
    collect_lookup_keys,
    scan_folders,
    to_storage_rows,
    partition_month,
    write_folder,
)
from billflow.sources.tables import empty_table, read_parquet, table_path
from billflow.workspace import (
    estimate_bytes,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

STAR_TABLES = (FACTS, MERCHANTS, CATEGORIES)

MOST_FOLDERS = 16

# Compact a month at this many updates per row, which caps write amplification at four rows each.
COMPACTION_RATIO = 0.25

_ESTIMATED_ROW_BYTES = 64
_MAX_HASH_JOIN_BYTES = 32 * 2**20

_ATTACHED = "attached"
_TOMBSTONE_COLUMNS = ("trans_id", "trade_time", "true AS is_removed")
_EXPENSE_CENTS_SQL = (
    f"bigint(100 * coalesce(sum(amount) FILTER (WHERE {IS_EXPENSE}), 0)) AS cents"
)

# Maps folder name -> month -> row count.
FolderRowCounts = dict[str, dict[str, int]]


class StarSchema(NamedTuple):
    """The fact table and its two dimensions."""

    facts: DataFrame
    merchants: DataFrame
    categories: DataFrame


class MaxIds(NamedTuple):
    """High-water marks for the ids in the star schema, or 0 if none has been used.

    Dangling foreign keys count too. Otherwise a new merchant or category could reuse such an id
    and be joined to unrelated facts.
    """

    trans_id: int = 0
    peer_id: int = 0
    category_id: int = 0


class AttachedSubset(NamedTuple):
    """All the `rows` that a job will look up in the files at `path`, attached as `table`."""

    table: Table
    path: str
    rows: DataFrame


class _KeySet(NamedTuple):
    """A materialized `table` of distinct keys, with their count (`number`) and min/max range."""

    table: DataFrame
    number: int
    lowest: int | str | None
    highest: int | str | None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> _KeySet:
        aggregates = {
            "number": f"count({key})",
            "lowest": f"min({key})",
            "highest": f"max({key})",
        }
        table, metrics = materialize_with_metrics(
            rows.select(key).distinct(), **aggregates
        )
        return cls(table, **metrics)

    def narrow(self, scan: DataFrame) -> DataFrame:
        """Apply `prefilter_scan`, or filter by key range if there are too many keys to inline.

        Ids increase with each load, so the range filter skips data from other loads.
        """
        if self.number <= MAX_INLINE_KEYS:
            return prefilter_scan(scan, self.table)
        return scan.where(F.col(*self.table.columns).between(self.lowest, self.highest))


@dataclass
class _TableLayout:
    """A table's data folders and per-column update logs. One folder may be an `attached` path."""

    definition: dict | None = None
    buckets: int = 1
    attached: str | None = None
    folders: FolderRowCounts = field(default_factory=dict)
    updates: dict[str, FolderRowCounts] = field(default_factory=dict)


class Store:
    """A snapshot of the tables at `location` as of commit `version`, by default the latest."""

    def __init__(
        self, spark: SparkSession, location: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.commits = f"{self.location}/_commits"
        self.version = (
            get_latest_version(spark, self.commits) if version is None else version
        )
        manifest = {"tables": {}, "batches": {}, "highest": {}, "cents_spent": {}}
        if self.version:
            commit_file = Location(spark, get_version_path(self.commits, self.version))
            if version and not commit_file.exists():
                raise FileNotFoundError(
                    f"the store at {location} has no commit {version}"
                )
            manifest = json.loads(commit_file.read_text())
        self.parts = {
            name: _TableLayout(**layout) for name, layout in manifest["tables"].items()
        }
        self.last_batches: dict[str, int] = manifest["batches"]
        self._highest = MaxIds(**manifest["highest"])
        self._cents_spent = Counter(manifest["cents_spent"])
        self._root = Location(spark, self.location).absolute
        self._excerpts: dict[str, DataFrame] = {}

    def begin(self) -> Transaction:
        return Transaction(self)

    def as_of(self, version: int) -> Store:
        return Store(self.spark, self.location, version)

    def attached_path(self, table: Table) -> str | None:
        """Return the path of the table's attached files, or None if it reads no rows from any."""
        layout = self._parts(table)
        return layout.attached if _ATTACHED in layout.folders else None

    def with_excerpts(self, excerpts: Iterable[AttachedSubset]) -> Store:
        """Return a job-scoped copy in which `find` reads these subsets, not the attached files."""
        store = copy.copy(self)
        store._excerpts = {
            table.name: rows
            for table, path, rows in excerpts
            if path == self.attached_path(table)
        }
        return store

    def star(self) -> StarSchema:
        return StarSchema(*(self.read(table) for table in STAR_TABLES))

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a table with its updates applied. For facts, `months` (yyyy-MM) prunes partitions.

        Updates too large to broadcast are applied with a bucketed join. Spark eliminates the join
        with a column's update log from any query that does not use the column.
        """
        logs = self._logs(table, months)
        bucketed = table.bucketed_by == table.key
        bucketed &= not all(self._is_small(folders, months) for _, folders in logs)
        scans = self._pieces(table, table, self._parts(table).folders, months, bucketed)
        if not bucketed:
            scans = [reduce(DataFrame.union, scans)]
        for log, folders in logs:
            updates = self._scan(table, log, folders, months, bucketed)
            fallback_hint = "shuffle_hash" if bucketed else None
            join_hint = (
                "broadcast" if self._is_small(folders, months) else fallback_hint
            )
            scans = [_updated(scan, log, updates, join_hint) for scan in scans]
        return reduce(
            DataFrame.union, (scan.selectExpr(*table.columns) for scan in scans)
        )

    def find(
        self,
        table: Table,
        wanted: DataFrame,
        months: Collection[str] | None = None,
        count: int = 0,
    ) -> DataFrame:
        """Join `wanted` to a bucketed table, scanning and shuffling as little of it as possible.

        `wanted` must be a scan or a materialized table that is unique on the bucket column. A
        small key set is pushed down as a Parquet filter that skips nearly all data. A large one is
        shuffled to match the buckets. Both sides are shuffled only if `wanted` is too large
        relative to the table. Passing its `count`, even an estimate, avoids reading the keys to
        check whether the set is small.
        """
        key = table.bucketed_by
        layout = self._parts(table)
        wanted_bytes = estimate_bytes(wanted)
        lookup_keys = None
        bucketed = False
        subset = self._excerpts.get(table.name)
        is_fully_bucketed = _ATTACHED not in layout.folders or subset is not None
        if (
            not self._is_small(layout.folders, months)
            and wanted_bytes <= layout.buckets * _MAX_HASH_JOIN_BYTES
        ):
            stored_count = _count_rows_by_month(layout.folders, months).total()
            has_filters = not table.by_month and is_fully_bucketed
            lookup_keys = collect_lookup_keys(
                wanted.select(key), layout.buckets, stored_count, has_filters, count
            )
            bucketed = lookup_keys is None and wanted_bytes > get_broadcast_threshold(
                self.spark
            )
            if bucketed and is_fully_bucketed:
                # Spark would shuffle the table if `wanted` had more partitions than it has buckets.
                wanted = wanted.repartition(layout.buckets, key)
            wanted = wanted.hint("shuffle_hash" if bucketed else "broadcast")

        scans = self._pieces(
            table, table, layout.folders, months, bucketed, lookup_keys, subset
        )
        if subset is not None:
            # A union of co-partitioned scans preserves the partitioning, so one join is enough.
            scans = [reduce(DataFrame.union, scans)]
        scans = [scan.join(wanted, key) for scan in scans]
        for log, folders in self._logs(table, months):
            updates = self._scan(table, log, folders, months, bucketed, lookup_keys)
            scans = [
                _updated(scan, log, updates.join(wanted, key, "semi")) for scan in scans
            ]
        return reduce(DataFrame.union, scans)

    def row_count(self, table: Table) -> int:
        """Return the table's row count from the manifest, without scanning any data."""
        return _count_rows_by_month(self._parts(table).folders).total()

    def highest_ids(self) -> MaxIds:
        return self._highest

    def monthly_totals(self) -> DataFrame:
        """Return the `facts` count and `expense` per `trade_month`, without scanning any data."""
        return _build_monthly_totals(
            self.spark,
            _count_rows_by_month(self._parts(FACTS).folders),
            self._cents_spent,
        )

    def compact(self, *tables: Table) -> Store:
        """Rewrite the tables, by default all, into one folder each with their updates applied."""
        txn = self.begin()
        for table in tables or (
            Table(**layout.definition) for layout in self.parts.values()
        ):
            txn.rewrite(table)
        return txn.commit()

    def create_views(self) -> None:
        """Register the star schema tables as temporary views for `spark.sql`."""
        for table in STAR_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def _parts(self, table: Table) -> _TableLayout:
        return self.parts.get(table.name, _TableLayout())

    def _logs(
        self, table: Table, months: Collection[str] | None
    ) -> list[tuple[Table, FolderRowCounts]]:
        updates = self._parts(table).updates.items()
        return [
            (_update_log_table(table, name), folders)
            for name, folders in updates
            if _count_rows_by_month(folders, months)
        ]

    def _is_small(
        self, folders: FolderRowCounts, months: Collection[str] | None = None
    ) -> bool:
        return _count_rows_by_month(
            folders, months
        ).total() * _ESTIMATED_ROW_BYTES <= get_broadcast_threshold(self.spark)

    def _pieces(
        self,
        table: Table,
        kind: Table,
        folders: FolderRowCounts,
        months: Collection[str] | None = None,
        bucketed: bool = False,
        lookup_keys: LookupKeys | None = None,
        subset: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Return raw scans of `folders`. `kind` is the table itself or one of its update logs."""
        layout, scans, paths = self._parts(table), [], []
        for name, month_counts in folders.items():
            selected_months = list(_count_rows_by_month({name: month_counts}, months))
            all_selected = len(selected_months) == len(month_counts)
            if name != _ATTACHED:
                paths += (
                    [name]
                    if all_selected
                    else [f"{name}/trade_month={month}" for month in selected_months]
                )
            elif selected_months:
                rows = subset
                if subset is None:
                    rows = read_parquet(self.spark, layout.attached, kind)
                elif bucketed:
                    rows = subset.repartition(layout.buckets, kind.bucketed_by)
                rows = to_storage_rows(kind, rows)
                rows = (
                    rows
                    if all_selected
                    else rows.where(partition_month(kind).isin(selected_months))
                )
                scans.append(lookup_keys.among(rows) if lookup_keys else rows)
        if paths:
            root = f"{self._root}/{kind.name}"
            buckets = layout.buckets if bucketed else None
            rows = scan_folders(self.spark, kind, root, paths, buckets)
            scans.append(lookup_keys.in_buckets(rows) if lookup_keys else rows)
        return scans or [empty_table(self.spark, to_storage_table(kind))]

    def _scan(self, *args: Any) -> DataFrame:
        return reduce(DataFrame.union, self._pieces(*args))


class Transaction:
    """A set of writes to a store's tables that become visible atomically on commit.

    Changes to the facts are propagated to the fact key table, the monthly totals and, if enabled,
    the category audit trail.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self._staged = copy.copy(store)
        self._staged.parts = copy.deepcopy(store.parts)
        self._last_batches = dict(store.last_batches)
        self._highest = [store._highest._asdict()]
        self._cents_spent = [store._cents_spent]
        self._touched: dict[str, Table] = {}
        self._pending: list[Callable[[], None]] = []

    def attach(self, table: Table, path: str) -> None:
        """Initialize a table from existing Parquet files, which are counted but not modified."""
        path = Location(self.store.spark, path).absolute
        layouts = [(kind, self._parts(kind)) for kind in _with_key_table(table)]
        id_columns = _id_columns(table)
        expense_exprs = [_EXPENSE_CENTS_SQL] if table == FACTS else []
        aggregates = [
            "count(*) AS rows",
            *expense_exprs,
            *(f"max({name}) AS {name}" for name in id_columns),
        ]

        def collect_stats() -> None:
            by_month = read_parquet(self.store.spark, path, table).groupBy(
                partition_month(table)
            )
            month_stats = {
                row[0]: row for row in by_month.agg(*map(F.expr, aggregates)).collect()
            }
            row_counts = Counter(
                {month: row.rows for month, row in month_stats.items()}
            )
            for kind, layout in layouts:
                layout.attached, layout.buckets = path, choose_bucket_count(
                    row_counts.total()
                )
                layout.folders[_ATTACHED] = (
                    dict(row_counts)
                    if kind.by_month
                    else {UNPARTITIONED: row_counts.total()}
                )
            self._highest += [row.asDict() for row in month_stats.values()]
            if expense_exprs:
                self._cents_spent.append(
                    {month: row.cents for month, row in month_stats.items()}
                )

        self._pending.append(collect_stats)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, dropping columns not in the schema and filling missing ones with null.

        The first append to attached fact keys or merchants also copies the attached rows into
        buckets, unless an `AttachedSubset` made scanning them unnecessary.
        """
        if table == FACTS:
            self.append_facts(rows)
        else:
            self._append(table, rows, rows.count)

    def append_facts(self, rows: DataFrame) -> DataFrame:
        """Append to the fact table and return the `monthly_totals` of the appended rows only."""
        fact_counts, cents = self._add_spending(rows, 1)
        self._append(FACTS, rows, fact_counts.total)
        self._extend_trail(rows)
        return _build_monthly_totals(self.store.spark, fact_counts, cents)

    def append_now(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to an unbucketed table, writing eagerly, and return the rows as written."""
        new_folders: FolderRowCounts = {}
        self._writing(table, table, new_folders, rows)()
        self._parts(table).folders.update(new_folders)
        return self._staged._scan(table, table, new_folders)

    def update(self, table: Table, column: str, rows: DataFrame) -> None:
        """Update `column` from `rows`, which must contain it and be unique on the table's key.

        Updates are partitioned and bucketed like their rows, so fact updates also need
        `trade_time` and merchant updates need the name.
        """
        if (table, column) == (
            FACTS,
            "category_id",
        ) and CATEGORY_TRAIL.name in self._staged.parts:
            rows = materialize(rows)
            self._extend_trail(rows)
        versioned = rows.withColumn("version", F.lit(self.store.version + 1))
        folders = self._parts(table).updates.setdefault(column, {})
        self._queue(table, _update_log_table(table, column), folders, versioned)

    def remove(self, table: Table, rows: DataFrame) -> int:
        """Delete the stored rows whose key appears in `rows`, along with their updates.

        Only the month partitions that contain a match are rewritten, folder by folder. Facts must
        be passed as complete rows without duplicates. Returns the number of rows deleted.
        """
        months = list(self._add_spending(rows, -1)[0]) if table == FACTS else None
        removed_counts = {}
        for target in _with_key_table(table):
            keys = _KeySet.of(rows, target.key)
            scan_months = months if target.by_month else None
            for kind, folders in self._kinds(target):
                removed_counts[kind.name] = self._remove(
                    target, kind, folders, keys, scan_months
                )
        if table == FACTS:
            self._extend_trail(rows.selectExpr(*_TOMBSTONE_COLUMNS))
        return removed_counts[table.name]

    def replace(self, table: Table, rows: DataFrame) -> None:
        if table == FACTS:
            self._extend_trail(self._staged.read(FACTS).selectExpr(*_TOMBSTONE_COLUMNS))
            self._cents_spent.clear()
        for kind in _with_key_table(table):
            self._staged.parts.pop(kind.name, None)
        self.append(table, rows)

    def rewrite(self, table: Table) -> None:
        """Rewrite a table into one folder, applying its updates and resizing its buckets."""
        rows = self._staged.read(table)
        count = _count_rows_by_month(self._parts(table).folders).total()
        self._staged.parts[table.name] = _TableLayout(
            buckets=choose_bucket_count(count)
        )
        self._queue(table, table, self._parts(table).folders, rows)

    def start_trail(self) -> None:
        """Record every fact's category, and each change to it, from this commit onward."""
        if CATEGORY_TRAIL.name not in self._staged.parts:
            self.write()
            self._parts(CATEGORY_TRAIL)
            self._extend_trail(self._staged.read(FACTS))

    def new_folder(self, name: str) -> str:
        """Return a unique path in the store for this transaction's non-table files."""
        return f"{self.store.location}/{name}/{self.store.version + 1:08d}-{uuid.uuid4().hex}"

    def mark_batch(self, stream_id: str, batch_id: int) -> None:
        """Record a stream's micro-batch id in this transaction so that a replay can be detected."""
        self._last_batches[stream_id] = batch_id

    def write(self) -> None:
        """Flush all pending writes without committing them."""
        pending, self._pending = self._pending, []
        run_concurrently(self.store.spark, *pending)

    def commit(self) -> Store:
        """Flush pending writes, publish them atomically and return the new snapshot."""
        self.write()
        for maintenance_step in (
            self._grow_buckets,
            self._fold_updates,
            self._merge_folders,
        ):
            for table in list(self._touched.values()):
                maintenance_step(table)
            self.write()
        store, cents_spent = self.store, Counter()
        for deltas in self._cents_spent:
            cents_spent.update(deltas)
        manifest = {
            "tables": {
                name: asdict(layout) for name, layout in self._staged.parts.items()
            },
            "batches": self._last_batches,
            "highest": {
                k: max(ids.get(k) or 0 for ids in self._highest) for k in MaxIds._fields
            },
            "cents_spent": cents_spent,
        }
        publish_text(
            store.spark,
            json.dumps(manifest, indent=1),
            store.commits,
            store.version + 1,
        )
        return store.as_of(store.version + 1)

    def _parts(self, table: Table) -> _TableLayout:
        self._touched[table.name] = table
        layout = self._staged.parts.setdefault(table.name, _TableLayout())
        layout.definition = asdict(table)
        return layout

    def _kinds(self, table: Table) -> list[tuple[Table, FolderRowCounts]]:
        """Return the table and each of its update logs, paired with their folders."""
        return [(table, self._parts(table).folders), *self._staged._logs(table, None)]

    def _append(self, table: Table, rows: DataFrame, count: Callable[[], int]) -> None:
        is_first_write = table.bucketed_by and not any(
            _count_rows_by_month(folders) for _, folders in self._kinds(table)
        )
        buckets = choose_bucket_count(count()) if is_first_write else 1
        for kind in _with_key_table(table):
            layout = self._parts(kind)
            layout.buckets = max(layout.buckets, buckets)
            scans_attached = (
                _ATTACHED in layout.folders and kind.name not in self.store._excerpts
            )
            if kind.bucketed_by and not kind.by_month and scans_attached:
                self._move(kind, kind, layout.folders, {_ATTACHED: [UNPARTITIONED]})
            self._pending.append(self._writing(kind, kind, layout.folders, rows, count))

    def _queue(
        self, table: Table, kind: Table, folders: FolderRowCounts, rows: DataFrame
    ) -> None:
        self._pending.append(self._writing(table, kind, folders, rows))

    def _writing(
        self,
        table: Table,
        kind: Table,
        folders: FolderRowCounts,
        rows: DataFrame,
        count_new_rows: Callable[[], int] | None = None,
    ) -> Callable[[], None]:
        layout = self._parts(table)
        name = f"write={uuid.uuid4().hex}"
        path = f"{self.store._root}/{kind.name}/{name}"

        def write() -> None:
            num_writers = _choose_writer_count(
                kind, rows, layout.buckets, count_new_rows
            )
            stats = write_folder(
                kind, rows, path, layout.buckets, _id_columns(kind), num_writers
            )
            self._highest.append(stats.highest)
            if stats.rows:
                folders[name] = stats.rows

        return write

    def _move(
        self,
        table: Table,
        kind: Table,
        folders: FolderRowCounts,
        months_by_folder: dict[str, Collection[str]],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite the given month partitions into one new folder, applying `filter_rows`."""
        retired = {
            name: _retire_partitions(folders, name, months)
            for name, months in months_by_folder.items()
        }
        self._queue(
            table, kind, folders, filter_rows(self._staged._scan(table, kind, retired))
        )

    def _remove(
        self,
        table: Table,
        kind: Table,
        folders: FolderRowCounts,
        keys: _KeySet,
        months: Collection[str] | None,
    ) -> int:
        if not (folders and keys.number):
            return 0
        key = table.key
        join = lookup_by_id if table in (*STAR_TABLES, FACT_KEYS) else lookup_packed

        def scan_key_locations(name: str) -> DataFrame:
            rows = self._staged._scan(table, kind, {name: folders[name]}, months)
            return rows.select(key, F.lit(name), partition_month(kind)).toDF(
                key, "name", "month"
            )

        key_locations = keys.narrow(
            reduce(DataFrame.union, map(scan_key_locations, folders))
        )
        by_folder = join(key_locations, keys.table, key, "semi").groupBy("name")
        matches = by_folder.agg(F.collect_set("month"), F.count("*")).collect()
        if matches:
            drop_matches = partial(join, table=keys.table, key=key, how="anti")
            self._move(
                table,
                kind,
                folders,
                {name: matched_months for name, matched_months, _ in matches},
                drop_matches,
            )
        return sum(count for *_, count in matches)

    def _add_spending(
        self, facts: DataFrame, sign: int
    ) -> tuple[Counter[str], Counter[str]]:
        """Add or subtract facts in the monthly totals; return row counts and cents by month."""
        by_month = to_storage_rows(FACTS, facts).groupBy(partition_month(FACTS))
        row_counts, cents = Counter(), Counter()
        for month, count, spent in by_month.agg(
            F.count("*"), F.expr(_EXPENSE_CENTS_SQL)
        ).collect():
            row_counts[month], cents[month] = count, sign * spent
        self._cents_spent.append(cents)
        return row_counts, cents

    def _extend_trail(self, events: DataFrame) -> None:
        if CATEGORY_TRAIL.name in self._staged.parts:
            versioned = events.withColumn("commit_no", F.lit(self.store.version + 1))
            self.append(CATEGORY_TRAIL, versioned)

    def _grow_buckets(self, table: Table) -> None:
        """Quadruple the bucket count of a table that has grown eightfold, like a rehash."""
        layout = self._parts(table)
        if (
            table.bucketed_by
            and choose_bucket_count(_count_rows_by_month(layout.folders).total())
            >= 4 * layout.buckets
        ):
            self.rewrite(table)

    def _fold_updates(self, table: Table) -> None:
        """Compact heavily updated months, unless every update log is small enough to broadcast."""
        (_, base_folders), *logs = table_and_logs = self._kinds(table)
        if all(self._staged._is_small(folders) for _, folders in logs):
            return
        row_counts = _count_rows_by_month(base_folders)
        update_counts = sum(
            (_count_rows_by_month(folders) for _, folders in logs), Counter()
        )
        if months_to_compact := [
            month
            for month, count in update_counts.items()
            if count >= COMPACTION_RATIO * row_counts[month]
        ]:
            self._queue(
                table, table, base_folders, self._staged.read(table, months_to_compact)
            )
            for _, folders in table_and_logs:
                for name in list(folders):
                    _retire_partitions(folders, name, months_to_compact)

    def _merge_folders(self, table: Table) -> None:
        """Merge the smallest folders once there are more than `MOST_FOLDERS`.

        A row only moves into a folder at least twice the size of its current one, so it is
        rewritten a logarithmic number of times.
        """
        for kind, folders in self._kinds(table):
            sizes = sorted(
                (sum(month_counts.values()), name)
                for name, month_counts in folders.items()
            )
            running_totals = itertools.accumulate(size for size, _ in sizes)
            merge_cutoffs = [
                n + 1
                for n, total in enumerate(running_totals)
                if total >= 2 * sizes[n][0]
            ]
            if merge_cutoffs and len(sizes) > MOST_FOLDERS:
                to_merge = {
                    name: list(folders[name]) for _, name in sizes[: merge_cutoffs[-1]]
                }
                self._move(table, kind, folders, to_merge)


def _count_rows_by_month(
    folders: FolderRowCounts, months: Collection[str] | None = None
) -> Counter[str]:
    """Return the row count of each non-empty month, optionally restricted to `months`."""
    row_counts = sum(map(Counter, folders.values()), Counter())
    return (
        row_counts
        if months is None
        else +Counter({month: row_counts[month] for month in months})
    )


def _build_monthly_totals(
    spark: SparkSession, facts: Counter[str], cents: Counter[str]
) -> DataFrame:
    columns = [list(facts), list(facts.values()), [cents[month] for month in facts]]
    schema = pa.schema(
        {"trade_month": pa.string(), "facts": pa.int64(), "cents": pa.int64()}
    )
    return spark.createDataFrame(pa.table(columns, schema=schema)).selectExpr(
        "trade_month", "facts", f"CAST(cents * 0.01 AS {MONEY}) AS expense"
    )


def _retire_partitions(
    folders: FolderRowCounts, name: str, months: Collection[str]
) -> dict[str, int]:
    """Retire a folder's `months` from the manifest and return its entry for those months only.

    An inactive month stays listed with a count of 0, which tells readers to select the other
    partitions individually.
    """
    month_counts = folders.pop(name)
    remaining = {
        month: 0 if month in months else count for month, count in month_counts.items()
    }
    if any(remaining.values()):
        folders[name] = remaining
    return {month: count - remaining[month] for month, count in month_counts.items()}


def _choose_writer_count(
    table: Table,
    rows: DataFrame,
    buckets: int,
    count_new_rows: Callable[[], int] | None,
) -> int | None:
    """Return the task count for a write dominated by file count rather than size, else None.

    Even a few rows produce a file per month and bucket. Only newly appended rows can exceed the
    buckets' capacity, in which case splitting large files matters more.
    """
    if not (table.by_month and table.bucketed_by and buckets > 1):
        return None
    if count_new_rows and choose_bucket_count(count_new_rows()) > buckets:
        return None
    return max(buckets, rows.sparkSession.sparkContext.defaultParallelism)


def _with_key_table(table: Table) -> tuple[Table, ...]:
    return (FACTS, FACT_KEYS) if table == FACTS else (table,)


def _id_columns(table: Table) -> list[str]:
    return [
        name
        for name in MaxIds._fields
        if name in table.columns and table in STAR_TABLES
    ]


def _update_log_table(table: Table, column: str) -> Table:
    """Return the table definition of a column's update log. The updated column comes second."""
    names = (table.key, column, "trade_time") if table.by_month else (table.key, column)
    columns = {**{name: table.columns[name] for name in names}, "version": "BIGINT"}
    return replace(table, name=f"{table.name}.{column}", columns=columns)


def _updated(
    rows: DataFrame, log: Table, updates: DataFrame, hint: str | None = None
) -> DataFrame:
    key, column, *_ = log.columns
    latest_updates = updates.groupBy(key).agg(
        F.expr(f"max_by({column}, version) AS _value"), F.expr("true AS _updated")
    )
    return (
        rows.join(latest_updates.hint(hint) if hint else latest_updates, key, "left")
        .withColumn(column, F.expr(f"IF(_updated, _value, {column})"))
        .drop("_updated", "_value")
    )


def write_star_schema(star: StarSchema, location: str) -> Store:
    """Replace the star schema at `location` with a copy of `star`, partitioning facts by month."""
    txn = Store(star.facts.sparkSession, location).begin()
    for table, rows in zip(STAR_TABLES, star):
        txn.replace(table, rows)
    return txn.commit()


def attach_star_schema(
    spark: SparkSession, data_dir: str, location: str, trail: bool = False
) -> Store:
    """Create a store at `location` from the three tables in `data_dir`, without copying them.

    If `trail` is set, the category audit trail is enabled from the first commit.
    """
    txn = _begin_initial_transaction(spark, location)
    for table in STAR_TABLES:
        txn.attach(table, table_path(data_dir, table))
    if trail:
        txn.start_trail()
    return txn.commit()


def create_store(spark: SparkSession, location: str) -> Store:
    """Create a store at `location` with the three star schema tables, all empty."""
    txn = _begin_initial_transaction(spark, location)
    for table in STAR_TABLES:
        txn.append(table, empty_table(spark, table))
    return txn.commit()


def open_existing_store(
    spark: SparkSession, location: str, version: int | None = None
) -> Store:
    """Open a store, raising if there is none so that a mistyped location is not read as empty."""
    store = Store(spark, location, version)
    if not store.version:
        raise FileNotFoundError(f"there is no store at {location}")
    return store


def _begin_initial_transaction(spark: SparkSession, location: str) -> Transaction:
    store = Store(spark, location)
    if store.version:
        raise FileExistsError(f"there is a store at {location} already")
    return store.begin()
