"""The warehouse fact table as a folder of Parquet loads with atomic commits.

Layout under the table's root folder::

    data/attempt=<unique id>/load=<load id>/date=<yyyy-MM-dd>/part-*.parquet
    _manifests/<n>.json

Every write goes to a new ``attempt`` folder that no reader knows about. It
becomes visible only when the next manifest file is created, exclusively, and
names it; manifest ``n`` maps each live load id to its attempt folder (or to an
adopted external Parquet path). So

* a load that fails half-way leaves an unreferenced folder and no visible rows,
* a retried or rerun load with the same id replaces the previous attempt in
  one step, so its rows are never doubled,
* replacing the whole table commits a manifest that names only the new rows,
* an entry that replaces others remembers their ids, so a rerun of a load whose rows
  were merged into it never adds them again,
* the checkpoint (newest ``Last_Updated_At``) only moves after a complete write.

Superseded attempt folders stay where they are; nothing here deletes files.
Manifests are small (one entry per load) and are read on the driver.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schemas import FACT_SCHEMA


class CommitConflict(RuntimeError):
    """Another writer committed the same manifest number first."""


class HadoopFiles:
    """Small file operations through Hadoop's FileSystem, so any Hadoop store works."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)

    def _p(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._p(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(p))]

    def size_bytes(self, p: str) -> int:
        """Total bytes under ``p`` (0 when it does not exist)."""
        if not self.exists(p):
            return 0
        return int(self._fs.getContentSummary(self._p(p)).getLength())

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._p(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_exclusive(self, p: str, text: str) -> bool:
        """Create ``p`` holding ``text``; False when it already exists."""
        if self.exists(p):
            return False
        try:
            stream = self._fs.create(self._p(p), False)
        except Exception:
            return False
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return True


def absorbed_ids(entries: dict[str, dict]) -> dict[str, int]:
    """Loads whose rows were merged into ``entries``. Numbered loads of one stream, which are
    merged in order, are kept as the stream's name and the highest number."""
    found: dict[str, int] = {}
    for entry in entries.values():
        for name, last in entry.get("absorbed", {}).items():
            found[name] = max(last, found.get(name, -1))
    return found


def numbered(load_id: str) -> tuple[str, int]:
    """A stream load's series and number; other loads are a series of their own."""
    match = re.fullmatch(r"(.+)-(\d{12})", load_id)
    return (match[1], int(match[2])) if match else (load_id, 0)


class ManifestTable:
    """A Parquet table made of named entries (loads, buckets) committed through manifests."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_cols: tuple[str, ...] = (), cluster_by: tuple[str, ...] = (),
                 files_per_partition: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark, self.root)
        self.schema = schema
        self.partition_cols = partition_cols
        self.cluster_by = cluster_by
        self.files_per_partition = files_per_partition
        self._known: tuple[int, dict] | None = None

    # -- manifests -------------------------------------------------------------
    @property
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def _latest(self) -> tuple[int, dict]:
        numbers = [int(n.split(".")[0]) for n in self.files.list_names(self._manifest_dir)
                   if n.endswith(".json") and n.split(".")[0].isdigit()]
        if not numbers:
            return 0, {"loads": {}}
        n = max(numbers)
        return n, json.loads(self.files.read_text(f"{self._manifest_dir}/{n}.json"))

    def _commit(self, change) -> dict:
        """Apply ``change(entries) -> entries`` and commit it as the next manifest.

        The manifest this writer committed last is tried first; if another
        writer has committed since, the exclusive create fails and the newest
        manifest is read from storage before trying again.
        """
        state = self._known
        for _ in range(20):
            n, manifest = state if state is not None else self._latest()
            entries = change(dict(manifest["loads"]))
            text = json.dumps({"loads": entries}, sort_keys=True)
            if self.files.create_exclusive(f"{self._manifest_dir}/{n + 1}.json", text):
                self._known = (n + 1, {"loads": entries})
                return entries
            state = None
        raise CommitConflict(f"could not commit to {self.root}")

    def loads(self) -> dict[str, dict]:
        """Live entries: id -> {"path": folder, "layout": "managed" | "flat"}."""
        return self._latest()[1]["loads"]

    def exists(self) -> bool:
        return bool(self.files.list_names(self._manifest_dir))

    def merged_into(self, load_id: str) -> str | None:
        """The merged entry that the load's rows are part of, if any."""
        series, number = numbered(load_id)
        return next((name for name, entry in self.loads().items()
                     if entry.get("absorbed", {}).get(series, -1) >= number), None)

    # -- reading ---------------------------------------------------------------
    def _read_entries(self, entries: list[dict]) -> DataFrame:
        names = [f.name for f in self.schema.fields]
        managed = [e["path"] for e in entries if e["layout"] == "managed"]
        flat = [e["path"] for e in entries if e["layout"] == "flat"]
        parts = []
        if managed:
            schema = T.StructType([*self.schema.fields, T.StructField("attempt", T.StringType()),
                                   T.StructField("load", T.StringType())])
            parts.append(self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
                         .parquet(*managed).select(*names))
        for path in flat:
            parts.append(self.spark.read.parquet(path).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self) -> DataFrame:
        """All rows of the committed entries."""
        return self._read_entries(list(self.loads().values()))

    def read_load(self, load_id: str) -> DataFrame:
        entry = self.loads().get(load_id)
        return self._read_entries([entry] if entry else [])

    def read_loads(self, load_ids: list[str]) -> DataFrame:
        live = self.loads()
        return self._read_entries([live[i] for i in load_ids if i in live])

    # -- writing ---------------------------------------------------------------
    def stage(self, rows: DataFrame, load_col: str) -> dict[str, str]:
        """Write entries (named by ``rows[load_col]``) without making them visible; returns
        id -> folder for ``commit``."""
        return self._write_attempt(rows, F.col(load_col))

    def commit(self, staged: dict[str, str], replaced: list[str] = (),
               meta: dict[str, dict] | None = None) -> None:
        """Make staged entries visible in one step, dropping the ids in ``replaced``; ``meta``
        adds small facts about an entry (such as its stamp) to the manifest. Loads already merged
        into another entry are left out."""
        dropped = {str(i) for i in replaced} | set(staged)
        meta = meta or {}

        def change(loads):
            merged = absorbed_ids(loads)
            out = {k: v for k, v in loads.items() if k not in dropped}
            out.update({k: {"path": p, "layout": "managed", **meta.get(k, {})}
                        for k, p in staged.items()
                        if merged.get(numbered(k)[0], -1) < numbered(k)[1]})
            return out
        self._commit(change)

    def _write_attempt(self, rows: DataFrame, load_col) -> dict[str, str]:
        """Write rows into a new attempt folder, one sub-folder per entry; returns id -> folder."""
        path = f"{self.root}/data/attempt={uuid.uuid4().hex}"
        names = [f.name for f in self.schema.fields]
        out = rows.select(*names, load_col.cast("string").alias("load"))
        if self.partition_cols:
            # Rows of one folder (load, date) go to at most ``files_per_partition`` tasks, so
            # each folder gets a bounded number of files however many tasks produced the rows;
            # adaptive execution still merges the groups when the data is small.
            spread = [F.pmod(F.xxhash64(*self.cluster_by), F.lit(self.files_per_partition))] \
                if self.cluster_by else []
            out = out.repartition(F.col("load"), *[F.col(c) for c in self.partition_cols], *spread)
        out.write.partitionBy("load", *self.partition_cols).parquet(path)
        written = {}
        for name in self.files.list_names(path):
            if name.startswith("load="):
                written[name[len("load="):]] = f"{path}/{name}"
        return written

    def write_load(self, rows: DataFrame, load_id: str, meta: dict | None = None) -> None:
        """Write one entry and make it visible atomically, replacing an earlier attempt of it."""
        self.write_loads(rows.withColumn("_load", F.lit(load_id)), "_load", [load_id],
                         {load_id: meta} if meta else None)

    def write_loads(self, rows: DataFrame, load_col: str, load_ids: list[str],
                    meta: dict[str, dict] | None = None) -> None:
        """Write several entries in one job (``rows[load_col]`` names each row's entry) and commit
        them together. Every id in ``load_ids`` is replaced; an id without rows is dropped."""
        self.commit(self.stage(rows, load_col), load_ids, meta)

    def replace(self, rows: DataFrame, load_id: str, meta: dict | None = None,
                read: list[str] | None = None) -> None:
        """Replace the entries named in ``read`` (all, if None) with ``rows`` as one entry,
        atomically. Entries committed since those were read stay."""
        written = self._write_attempt(rows, F.lit(load_id))

        def change(loads):
            gone = {k: entry for k, entry in loads.items() if read is None or k in read}
            merged = absorbed_ids(gone)
            for series, number in map(numbered, gone):
                merged[series] = max(number, merged.get(series, -1))
            return {**{k: entry for k, entry in loads.items() if k not in gone},
                    **{k: {"path": p, "layout": "managed", "absorbed": merged, **(meta or {})}
                       for k, p in written.items()}}
        self._commit(change)

    def fold(self, name: str, merge=None, most: int = 100) -> None:
        """Put the loads of the series ``name`` into one entry once there are ``most``; entries made so
        are put together in the same way. A long stream thus leaves a number of entries that grows with
        the logarithm of its batches, and rewrites each row as rarely. ``merge`` shortens the rows of
        the entries put together; without it they stay as they are."""
        for level in range(10):
            series = f"{name}-level{level}" if level else name
            entries = {k: v for k, v in self.loads().items() if numbered(k)[0] == series}
            if len(entries) < most:
                return
            rows = self.read_loads(list(entries))
            self.replace(merge(rows) if merge else rows, f"{name}-level{level + 1}-{numbered(max(entries))[1]:012d}",
                         self._folded_meta(entries), list(entries))

    def _folded_meta(self, entries: dict[str, dict]) -> dict:
        """What the manifest says about an entry made of ``entries``."""
        return {}

    def adopt(self, path: str, load_id: str = "adopted", meta: dict | None = None) -> None:
        """Take an existing Parquet table in as one entry, without copying."""
        extra = meta or {}
        self._commit(lambda loads: {**loads, load_id: {"path": path, "layout": "flat", **extra}})


class FactTable(ManifestTable):
    """An hourly fact table with atomic, replayable loads, partitioned by date within each load.

    Each entry records the newest ``Last_Updated_At`` it holds (``stamp_us``, epoch
    microseconds), so the table's checkpoint is read from the manifest without
    scanning the facts.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_date: int = 16):
        super().__init__(spark, root, FACT_SCHEMA, ("date",), ("job_id", "hour"), files_per_date)

    def adopt(self, path: str, load_id: str = "adopted", meta: dict | None = None) -> None:
        """Take an existing fact table in as one entry; its newest stamp is measured once."""
        if meta is None:
            stamp = self.spark.read.parquet(path).agg(
                F.max(F.unix_micros("Last_Updated_At"))).first()[0]
            meta = {"stamp_us": None if stamp is None else int(stamp)}
        super().adopt(path, load_id, meta)

    def _folded_meta(self, entries: dict[str, dict]) -> dict:
        stamps = [v["stamp_us"] for v in entries.values() if v.get("stamp_us") is not None]
        streamed = [span for v in entries.values() for span in v.get("streamed", [])]
        return {"stamp_us": max(stamps, default=None), "spans": [],
                "streamed": [[min(lo for lo, _ in streamed), max(hi for _, hi in streamed)]] if streamed else []}

    def checkpoint_micros(self) -> int | None:
        """Newest stamp over the committed entries, or None for an empty table."""
        entries = list(self.loads().values())
        if any("stamp_us" not in e for e in entries):
            value = self.read().agg(F.max(F.unix_micros("Last_Updated_At"))).first()[0]
            return None if value is None else int(value)
        stamps = [e["stamp_us"] for e in entries if e["stamp_us"] is not None]
        return max(stamps) if stamps else None


def checkpoint_of(facts: DataFrame, default) -> DataFrame:
    """One row: the newest ``Last_Updated_At``, or ``default`` when there are no rows."""
    return facts.agg(F.coalesce(F.max("Last_Updated_At"), F.lit(default)).alias("sink_high_water"))
