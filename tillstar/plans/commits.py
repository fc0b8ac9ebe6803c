"""The commit record of a warehouse: which loads its tables consist of.

Every load writes its files into folders of its own. They count from the moment a new version
of the record names them, which is one small file. So a reader sees a load completely or not
at all, a load that fails midway changes nothing, and a replayed batch takes the place of the
earlier one in all tables at once.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import asdict, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = ("load_id string, kind string, batch_id long, merged boolean, years_gone array<int>, "
                "batches_gone array<long>")
BATCH, YEAR, SNAPSHOT = "batch", "year", "snapshot"


@dataclass(frozen=True)
class Entry:
    """One load: a batch, a rebuilt sale year, or a snapshot of several loads.

    ``merged`` loads are read through a snapshot. The facts of ``years_gone`` and of
    ``batches_gone`` have been replaced by later loads.
    """

    load_id: str
    kind: str
    batch_id: int | None = None
    merged: bool = False
    years_gone: tuple[int, ...] = ()
    batches_gone: tuple[int, ...] = ()


def new_load_id() -> str:
    return "load-" + uuid.uuid4().hex[:12]


def with_batch(entries: list[Entry], load_id: str, batch_id: int) -> list[Entry]:
    """The entries once a load has put a batch in place of what the warehouse has of it.

    A snapshot that holds the batch no longer counts; the loads that it merged do again.
    """
    if any(e.merged and e.batch_id == batch_id for e in entries):
        entries = [replace(e, merged=False) for e in entries if e.kind != SNAPSHOT]
    left = [replace(e, batches_gone=(*e.batches_gone, batch_id)) if e.kind == YEAR else e
            for e in entries if e.batch_id != batch_id]
    return [*left, Entry(load_id, BATCH, batch_id)]


def with_year(entries: list[Entry], load_id: str, year: int) -> list[Entry]:
    """The entries once a load has replaced the facts of one sale year, whatever their batch."""
    return [*(replace(e, years_gone=tuple({*e.years_gone, year})) for e in entries), Entry(load_id, YEAR)]


def with_snapshot(entries: list[Entry], load_id: str) -> list[Entry]:
    """The entries once a load has merged all others."""
    return [*(replace(e, merged=True) for e in entries if e.kind != SNAPSHOT), Entry(load_id, SNAPSHOT)]


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def latest(self) -> tuple[int, list[Entry]]:
        """The number of the latest version, 0 if there is none, and its entries."""
        try:
            stored = self.spark.read.schema(f"{ENTRY_SCHEMA}, version int").parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, []
        version = stored.agg(F.max("version")).first()[0] or 0
        rows = stored.where(F.col("version") == version).drop("version").collect()
        return version, [Entry(**{k: tuple(v) if isinstance(v, list) else v for k, v in row.asDict().items()}) for row in rows]

    def commit(self, version: int, entries: list[Entry]) -> None:
        """Write the version after the given one. Fails if another writer was faster."""
        rows = [tuple(asdict(e).values()) for e in entries]
        (self.spark.createDataFrame(rows, ENTRY_SCHEMA).coalesce(1).write.mode("error")
         .parquet(f"{self.path}/version={version + 1}"))


def in_force(entries: list[Entry], facts: bool = True) -> Column:
    """Whether a stored row belongs to the loads that count (and, for facts, hasn't been replaced)."""
    alike = defaultdict(list)
    for e in entries:
        if not e.merged:
            alike[(e.years_gone, e.batches_gone) if facts else ()].append(e.load_id)
    found = F.lit(False)
    for gone, load_ids in alike.items():
        rows = F.col("load_id").isin(load_ids)
        if facts and gone[0]:
            rows &= ~F.col("sale_year").isin(list(gone[0]))
        if facts and gone[1]:
            rows &= ~F.col("batch_id").isin(list(gone[1]))
        found = rows if len(alike) == 1 else found | rows
    return found


# The facts that count, as SQL that looks the record up at every read.
LIVE_FACT_SQL = """(
SELECT f.* FROM parquet.`{facts}` f JOIN parquet.`{commits}` c
ON f.load_id = c.load_id AND NOT c.merged AND NOT array_contains(c.years_gone, f.sale_year)
   AND NOT array_contains(c.batches_gone, f.batch_id)
WHERE c.version = (SELECT max(version) FROM parquet.`{commits}`))"""
