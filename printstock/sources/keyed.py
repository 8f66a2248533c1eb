"""An append-only keyed table, split into hash buckets, with a commit log.

Upserts, incremental refreshes and streaming sinks need to replace some rows
of a table many times.  Plain Parquet has no MERGE, and overwriting files in
place is neither atomic nor safe when a job stops half way.  So every commit
writes only the buckets it touches, into a new folder, and then appends one
entry to ``commits`` naming the current folders of every bucket and the batch it
applied.  Readers follow the newest entry; nothing is ever deleted or
rewritten in place.  Every attempt at a commit has folders of its own, so a
stopped job leaves at most folders that no log entry names, the next attempt is
not in their way, and a batch already in the log is skipped when replayed.

``commit`` replaces what its buckets held.  ``add`` leaves it and writes the new rows
beside it as one more piece of each bucket; ``merge``, which the table is opened with,
decides between the rows of all pieces when they are read.  Adding therefore costs what
the batch holds, not what the table holds.  The last ``PIECES`` pieces of like size become
one when they are complete, so a row is written again only as often as the number of
batches has grown ``PIECES`` times.

Entries are numbered without gaps, and an entry appears whole under its number or
not at all.  Of two writers that start from the same state only one gets the next
number; the other one is refused, has changed nothing, and can apply its batch again
to the table as it is then.

Rows are assigned to buckets by a hash of ``bucket_columns`` (a prefix of
the key), so all rows that are recomputed together share a bucket.  The
bucket count is fixed when the table is first written and kept in the log;
it defaults to the session's shuffle partitions, so it grows with the cluster.
A bucket's rows are written by several tasks, never funnelled through one, and
sorted by its columns, since rows of one key beside each other take less space in
files and in later shuffles.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("n_buckets", T.IntegerType()),
    T.StructField("buckets", T.ArrayType(T.StructType([
        T.StructField("bucket", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("level", T.IntegerType())]))),
])
#: Pieces of one level that become a piece of the next.
PIECES = 8


class CommitRefused(RuntimeError):
    """Another writer has changed the table since it was opened."""


class BucketedTable:
    """A table at ``path`` whose rows live in ``buckets`` hash buckets.

    ``buckets`` may be left out: an existing table keeps the count it was
    written with, a new one takes ``spark.sql.shuffle.partitions``.  Naming a
    count that differs from an existing table's is an error, since rows would
    land in the wrong buckets.

    ``merge`` takes rows of this table and returns those that count.  Merging some of
    the rows first must not change the result.  Only tables that have it can ``add``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 bucket_columns: Sequence[str], buckets: int | None = None,
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket_columns = list(bucket_columns)
        self.merge = merge
        self._log = f"{self.path}/commits"
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self._log).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._head = self._newest()
        self._added: Sequence[Row] | None = None
        stored = self._head.n_buckets if self._head is not None else None
        if stored is not None and buckets is not None and stored != buckets:
            raise ValueError(f"{self.path} has {stored} buckets, not {buckets}")
        self.buckets = int(stored or buckets or spark.conf.get("spark.sql.shuffle.partitions"))

    def bucket_of(self) -> Column:
        """The bucket of a row, from its bucket columns."""
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.bucket_columns]), F.lit(self.buckets)).cast("int")

    def _entry(self, version: int) -> str:
        return f"{self._log}/{version:010d}.json"

    def _newest(self):
        """The newest log entry, found by halving, since numbers have no gaps; None for a table never written."""
        def written(version: int) -> bool:
            return self._files.exists(self._hadoop.Path(self._entry(version)))

        low, high = 0, 1
        while written(high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if written(middle) else (low, middle)
        return self.spark.read.schema(LOG_SCHEMA).json(self._entry(low)).first() if low else None

    def _publish(self, entry: Row) -> None:
        """Writes a log entry beside the log, then moves it to its number, which fails if that is taken."""
        draft = self._hadoop.Path(f"{self._log}/_{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(entry.asDict(recursive=True)).encode()))
        out.close()
        jvm = self.spark.sparkContext._jvm
        files = self._hadoop.FileContext.getFileContext(self._files.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(draft, self._hadoop.Path(self._entry(entry.version)), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            raise CommitRefused(f"{self.path} has a version {entry.version} already; open it again and repeat the batch") from error

    def head(self):
        """The log entry that this object works from, or None for a table never written."""
        return self._head

    def applied_batches(self) -> set[str]:
        """All batches in the log."""
        if self._head is None:
            return set()
        log = self.spark.read.schema(LOG_SCHEMA).json(f"{self._log}/*.json")
        return {r.batch for r in log.where(F.col("batch").isNotNull()).select("batch").collect()}

    def has_applied(self, batch: str) -> bool:
        """Whether a batch is in the log, without reading the log into the driver."""
        if self._head is None:
            return False
        return not self.spark.read.schema(LOG_SCHEMA).json(f"{self._log}/*.json").where(F.col("batch") == F.lit(batch)).isEmpty()

    def pieces(self) -> dict[int, list[Row]]:
        """The current pieces of every bucket, oldest first."""
        found: dict[int, list[Row]] = {}
        for piece in self._head.buckets if self._head else []:
            found.setdefault(piece.bucket, []).append(piece)
        return found

    def stored(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows of all pieces, not merged yet, optionally of some buckets only."""
        pieces = self.pieces()
        wanted = sorted(pieces) if buckets is None else sorted(set(buckets) & set(pieces))
        return self._rows([p for b in wanted for p in pieces[b]])

    def _rows(self, pieces: Sequence[Row]) -> DataFrame:
        if not pieces:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[p.location for p in pieces])

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows, optionally of some buckets only."""
        rows = self.stored(buckets)
        return self.merge(rows) if self.merge else rows

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that rows with these bucket columns fall into (at most ``buckets`` values)."""
        return sorted(r[0] for r in rows.select(self.bucket_of().alias("b")).distinct().collect())

    def commit(self, rows: DataFrame, touched: Sequence[int], batch: str | None = None) -> int:
        """Replace the contents of the ``touched`` buckets with ``rows``; returns the new version.

        ``rows`` must hold the complete new contents of exactly those buckets.  Raises
        ``CommitRefused`` if another writer was faster.
        """
        kept = {b: p for b, p in self.pieces().items() if b not in set(touched)}
        return self._record(kept, self._write(rows, {}), batch)

    def add(self, rows: DataFrame, touched: Sequence[int] | None = None, batch: str | None = None) -> int:
        """Add ``rows``, which lie in the ``touched`` buckets, to what these hold; returns the new version.

        Without ``touched``, ``rows`` are computed only once, to be written.  If there is
        nothing to write, the version stays.  Raises ``CommitRefused`` if another writer was
        faster.
        """
        if self.merge is None:
            raise ValueError(f"{self.path} was opened without a way to merge rows")
        kept, levels, complete = self.pieces(), {}, []
        for b in range(self.buckets) if touched is None else touched:
            pieces, level = kept.get(b, []), 0
            while [p.level or 0 for p in pieces[1 - PIECES:]] == [level] * (PIECES - 1):
                complete += pieces[1 - PIECES:]
                pieces, level = pieces[:1 - PIECES], level + 1
            kept[b], levels[b] = pieces, level
        if complete:
            rows = self.merge(self._rows(complete).unionByName(rows.select(*self.schema.names)))
        new = self._write(rows, levels)
        if new:
            self._record(kept, new, batch)
        self._added = None if complete else [p for pieces in new.values() for p in pieces]
        return self._head.version if self._head else 0

    def added(self) -> DataFrame | None:
        """The rows of the last ``add`` as they were stored, or None if they were merged with earlier ones."""
        return None if self._added is None else self._rows(self._added)

    def _write(self, rows: DataFrame, levels: dict[int, int]) -> dict[int, list[Row]]:
        """Write ``rows`` as one new piece per bucket that they lie in."""
        version = self._head.version + 1 if self._head else 1
        folder = f"{self.path}/data/v{version:010d}-{uuid.uuid4().hex}"
        # Each bucket is split over about shuffle_partitions / buckets tasks by a
        # hash of the whole row, so a bucket (or a key) holding a large share of
        # the rows is written in parallel, while the number of files stays near
        # the number of tasks.  Many copies of one row are split by size, which
        # only adaptive execution can do.
        names = self.schema.names
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        spread = max(1, -(-tasks // self.buckets))
        salt = F.pmod(F.xxhash64(*names), F.lit(spread))
        placed = rows.select(*names, self.bucket_of().alias("bucket_id"), salt.alias("_salt"))
        by = [F.col("bucket_id"), F.col("_salt")]
        adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        placed = placed.hint("rebalance", *by) if adaptive else placed.repartition(*by)
        (placed.drop("_salt")
               .sortWithinPartitions("bucket_id", *self.bucket_columns, *[n for n in names if n not in self.bucket_columns])
               .write.mode("errorifexists").partitionBy("bucket_id").parquet(folder))
        written = set()
        listed = T.StructType([*self.schema.fields, T.StructField("bucket_id", T.IntegerType())])
        for f in self.spark.read.schema(listed).parquet(folder).inputFiles():
            part = [p for p in f.split("/") if p.startswith("bucket_id=")]
            if part:
                written.add(int(part[0].split("=", 1)[1]))
        return {b: [Row(bucket=b, location=f"{folder}/bucket_id={b}", level=levels.get(b, 0))] for b in written}

    def _record(self, kept: dict[int, list[Row]], new: dict[int, list[Row]], batch: str | None) -> int:
        """Publish the ``new`` pieces beside the ``kept`` ones; returns the new version."""
        version = self._head.version + 1 if self._head else 1
        row = Row(version=version, batch=batch, n_buckets=self.buckets,
                  buckets=[p for b in sorted({*kept, *new}) for p in [*kept.get(b, []), *new.get(b, [])]])
        self._publish(row)
        self._head = row
        return version
