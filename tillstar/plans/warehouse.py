"""The star-schema load: clean, join, upsert five dimensions, append the fact.

Storage layout below a target folder (plain Parquet, no table format needed):

``fact_sales/load_id=L/sale_year=Y``
    Fact rows with the ``batch_id`` they came with, partitioned for year pruning.
``dim_<name>/load_id=L``
    Each load's latest row per key, with the ``run_no`` and ``seq`` that rank it.
    A dimension is read as the latest row per key over all loads, which is an
    upsert: new keys are added and existing keys take their newest attributes.
``quarantine_lines/load_id=L``, ``quarantine_products/load_id=L``
    Lines whose time or quantity does not parse, and product rows whose price
    does not read, each with its reason.
``commits``
    The record that names the loads in force (see ``tillstar.plans.commits``). Files of
    failed or replaced loads stay where they are and are not read.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.cleaning import (clean_product_master, parse_transactions, price_rejects,
                                         priced_products, rejected_lines, unpriced_products, valid_lines)
from tillstar.operators.joins import join_product_master
from tillstar.operators.latest import latest_per_key
from tillstar.plans.commits import (BATCH, LIVE_FACT_SQL, SNAPSHOT, CommitLog, Entry, in_force, new_load_id, with_batch,
                                    with_snapshot, with_year)
from tillstar.sources.extracts import read_customers, read_pos_transactions, read_products

FACT_SCHEMA = T.StructType([
    T.StructField("sales", T.DecimalType(18, 2)),
    T.StructField("product_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_sale", T.DecimalType(18, 2)),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    attrs: tuple[str, ...]
    schema: T.StructType


DIMENSIONS = {
    "product": Dimension("dim_product", "product_id", ("product_name", "product_price"), T.StructType([
        T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.DecimalType(10, 2))])),
    "customer": Dimension("dim_customer", "customer_id", ("customer_name",), T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType())])),
    "supplier": Dimension("dim_supplier", "supplier_id", ("supplier_name",), T.StructType([
        T.StructField("supplier_id", T.LongType()), T.StructField("supplier_name", T.StringType())])),
    "store": Dimension("dim_store", "store_id", ("store_name",), T.StructType([
        T.StructField("store_id", T.LongType()), T.StructField("store_name", T.StringType())])),
    "order": Dimension("dim_order", "order_id", ("order_date",), T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("order_date", T.DateType())])),
}
RANK_COLUMNS = ("run_no", "seq")


def sale_amount(price: str = "product_price", quantity: str = "qty"):
    """Price times quantity, exact to the cent (decimal arithmetic, no floating point)."""
    return (F.col(price) * F.col(quantity)).cast("decimal(18,2)")


def fact_rows(joined: DataFrame, *extra: Column) -> DataFrame:
    """One fact row per joined line, with the extra columns; nothing is deduplicated."""
    amount = sale_amount()
    return joined.select(
        amount.alias("sales"), "product_id", "supplier_id", F.to_date("order_time").alias("order_date"),
        "store_id", "customer_id", "order_id", F.col("qty").alias("quantity"), amount.alias("total_sale"), *extra)


def joined_lines(pos: DataFrame, customers: DataFrame, products: DataFrame,
                 keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """The joined rows that become facts: valid lines x customers x validly priced products."""
    parsed = parse_transactions(pos)
    return join_product_master(valid_lines(parsed), customers, priced_products(clean_product_master(products)),
                               keep_extra)


def fact_from_extracts(pos: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact rows of one full load, as a lazy plan over the raw extracts."""
    return fact_rows(joined_lines(pos, customers, products))


def fact_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows of one full load of the extracts stored under ``source_dir``."""
    return fact_from_extracts(read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                              read_products(spark, source_dir))


def dimension_candidates(joined: DataFrame, dim: Dimension, run_no: int = 0) -> DataFrame:
    """Each key's latest row within ``joined`` (greatest seq, then greatest values)."""
    rows = joined
    if dim.key == "order_id":
        rows = joined.withColumn("order_date", F.to_date("order_time"))
    rows = rows.withColumn("run_no", F.lit(run_no))
    return latest_per_key(rows, dim.key, dim.attrs, RANK_COLUMNS)


def dimension_view(rows: DataFrame, dim: Dimension) -> DataFrame:
    """Latest row per key over stored (or candidate) dimension rows, as key and attributes."""
    return latest_per_key(rows, dim.key, dim.attrs, RANK_COLUMNS).select(dim.key, *dim.attrs)


def upsert_dimension(joined: DataFrame, dim: Dimension) -> DataFrame:
    """The dimension one load gives from its joined rows."""
    return dimension_view(dimension_candidates(joined, dim), dim)


class Warehouse:
    """Path-based star schema under one target folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.path("commits"))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table with all loads, whether they count or not; empty if nothing was written yet."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(self.path(table))
        except AnalysisException as error:
            if schema is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, table: str, load_id: str, *partitions: str) -> None:
        rows.write.partitionBy(*partitions).parquet(f"{self.path(table)}/load_id={load_id}")

    def write_dimension(self, joined: DataFrame, kind: str, load_id: str, run_no: int = 0) -> None:
        """Write a load's latest row per key of one dimension."""
        dim = DIMENSIONS[kind]
        self._write(dimension_candidates(joined, dim, run_no), dim.name, load_id)

    def write_dimensions(self, joined: DataFrame, load_id: str, run_no: int = 0) -> None:
        """Write all five dimensions; the writes are independent, so they run as concurrent jobs."""
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            futures = [pool.submit(self.write_dimension, joined, kind, load_id, run_no) for kind in DIMENSIONS]
            for future in futures:
                future.result()

    def write_facts(self, facts: DataFrame, batch_id: int, load_id: str) -> None:
        self._write(facts.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("sale_year", F.year("order_date")),
                    "fact_sales", load_id, "sale_year")

    def write_quarantine(self, lines: DataFrame | None, products: DataFrame | None, load_id: str) -> None:
        for table, rows in (("quarantine_lines", lines), ("quarantine_products", products)):
            if rows is not None:
                self._write(rows, table, load_id)

    def stage(self, joined: DataFrame, load_id: str) -> DataFrame:
        """Write a load's joined rows once and read them back.

        The six table writes then read the staged files instead of repeating
        both joins, and a lost executor re-reads files rather than recomputing
        the join lineage. Each load has its own folder, so a long-running
        stream never lists earlier loads' files.
        """
        self._write(joined, "staging_joined", load_id)
        return self.spark.read.parquet(f"{self.path('staging_joined')}/load_id={load_id}")

    def commit_batch(self, batch_id: int, load_id: str) -> None:
        """Let a load's files count, in place of what the warehouse had of the batch."""
        version, entries = self.log.latest()
        self.log.commit(version, with_batch(entries, load_id, batch_id))

    def write_batch(self, joined: DataFrame, batch_id: int, run_no: int = 0,
                    rejected: DataFrame | None = None, bad_products: DataFrame | None = None,
                    after_dimensions: Callable[[int], None] | None = None, waiting: DataFrame | None = None,
                    extra: tuple[str, ...] = ()) -> None:
        """Write one batch: quarantine and staged join (concurrently), dimensions, facts, then the commit.

        Nothing counts before the commit, so a batch that fails midway leaves all tables as they
        were. ``after_dimensions`` is called with the batch id between dimensions and facts.
        ``waiting`` are lines kept for the next batch, ``extra`` columns that facts keep.
        """
        load_id = new_load_id()
        with ThreadPoolExecutor(max_workers=2) as pool:
            quarantine = pool.submit(self.write_quarantine, rejected, bad_products, load_id)
            staged = self.stage(joined, load_id)
            quarantine.result()
        self.write_dimensions(staged, load_id, run_no)
        if after_dimensions is not None:
            after_dimensions(batch_id)
        self.write_facts(fact_rows(staged, *map(F.col, extra)), batch_id, load_id)
        if waiting is not None:
            self._write(waiting, "waiting_lines", load_id)
        self.commit_batch(batch_id, load_id)

    def waiting_lines(self, before_batch: int, schema: T.StructType) -> DataFrame:
        """The lines that the latest batch before the given one left waiting."""
        earlier = [e for e in self.log.latest()[1] if e.kind == BATCH and e.batch_id < before_batch]
        last = max(earlier, key=lambda e: e.batch_id).load_id if earlier else ""
        stored = self._read("waiting_lines", T.StructType([*schema, T.StructField("load_id", T.StringType())]))
        return stored.where(F.col("load_id") == last).drop("load_id")

    def fact(self, years: list[int] | None = None) -> DataFrame:
        """The stored fact rows; with ``years``, only those sale-year partitions are listed and read."""
        stored = self.fact_with_partitions()
        if years is not None:
            stored = stored.where(F.col("sale_year").isin(list(years)))
        return stored.select(*FACT_COLUMNS)

    def has_batch(self, batch_id: int) -> bool:
        """Whether a load of this batch is in force."""
        return any(entry.batch_id == batch_id for entry in self.log.latest()[1])

    def fact_with_partitions(self, *extra: T.StructField) -> DataFrame:
        """The stored fact rows with their batch_id and sale_year, and extra columns that a load kept."""
        schema = T.StructType([*FACT_SCHEMA, *extra, T.StructField("batch_id", T.LongType()), T.StructField("load_id", T.StringType()),
                               T.StructField("sale_year", T.IntegerType())])
        return self._read("fact_sales", schema).where(in_force(self.log.latest()[1])).drop("load_id")

    def live_fact_sql(self) -> str:
        """The fact table as SQL text that finds the loads in force again at every read."""
        return LIVE_FACT_SQL.format(facts=self.path("fact_sales"), commits=self.path("commits"))

    def dimension_rows(self, kind: str, entries: list[Entry] | None = None) -> DataFrame:
        """What each load in force (or each of the given ones) gave a dimension: key, attributes, run_no and seq."""
        dim = DIMENSIONS[kind]
        schema = T.StructType([*dim.schema, T.StructField("run_no", T.IntegerType()), T.StructField("seq", T.LongType()),
                               T.StructField("load_id", T.StringType())])
        entries = self.log.latest()[1] if entries is None else entries
        return self._read(dim.name, schema).where(in_force(entries, facts=False)).drop("load_id")

    def dimension(self, kind: str) -> DataFrame:
        return dimension_view(self.dimension_rows(kind), DIMENSIONS[kind])

    def quarantine_lines(self) -> DataFrame:
        """The set-aside lines of all batches in force, with their batch_id."""
        batches = [(e.load_id, e.batch_id) for e in self.log.latest()[1] if e.kind == BATCH]
        loads = self.spark.createDataFrame(batches, "load_id string, batch_id long")
        return self._read("quarantine_lines").join(F.broadcast(loads), "load_id").drop("load_id")

    def rebuild_year(self, facts: DataFrame, year: int) -> None:
        """Replace every stored fact of one sale year with ``facts`` of that year.

        facts may have a ``batch_id``: the batch that a row came with, which a replay replaces
        later. Without it, all rows belong to the only batch of the warehouse.
        """
        version, entries = self.log.latest()
        if "batch_id" not in facts.columns:
            batches = {e.batch_id for e in entries if e.kind == BATCH}
            if len(batches) > 1:
                raise ValueError("facts need a batch_id, because the warehouse has several batches")
            facts = facts.withColumn("batch_id", F.lit(next(iter(batches), 0)).cast("long"))
        load_id = new_load_id()
        inside = facts.where((F.col("order_date") >= F.lit(f"{year}-01-01").cast("date"))
                             & (F.col("order_date") < F.lit(f"{year + 1}-01-01").cast("date")))
        self._write(inside.withColumn("sale_year", F.lit(year)), "fact_sales", load_id, "sale_year")
        self.log.commit(version, with_year(entries, load_id, year))

    def compact(self) -> None:
        """Merge what all loads left into one snapshot: a row per dimension key, and facts in fewer files.

        Readers get the same rows before and after. A later replay of a merged batch reads the
        separate loads again, until the next snapshot.
        """
        version, entries = self.log.latest()
        if not entries or [e.kind for e in entries if not e.merged] == [SNAPSHOT]:
            return
        load_id = new_load_id()
        for kind, dim in DIMENSIONS.items():
            self._write(latest_per_key(self.dimension_rows(kind), dim.key, dim.attrs, RANK_COLUMNS), dim.name, load_id)
        facts = self.spark.sql("SELECT /*+ REBALANCE(sale_year) */ * FROM {facts}", facts=self.fact_with_partitions())
        self._write(facts, "fact_sales", load_id, "sale_year")
        self.log.commit(version, with_snapshot(entries, load_id))


def load_extracts(spark: SparkSession, pos: DataFrame, customers: DataFrame, products: DataFrame,
                  target_dir: str, batch_id: int = 0, run_no: int = 0,
                  clean_master: DataFrame | None = None) -> Warehouse:
    """Load one batch of extracts into the warehouse at ``target_dir``.

    ``clean_master`` (cleaned rows with ``price_valid``) replaces the cleaned
    ``products`` as the master the lines join, e.g. a master as of a date.
    """
    parsed = parse_transactions(pos)
    clean = clean_master if clean_master is not None else clean_product_master(products)
    joined = join_product_master(valid_lines(parsed), customers, priced_products(clean))
    wh = Warehouse(spark, target_dir)
    bad = price_rejects(products) if clean_master is None else unpriced_products(clean_master)
    wh.write_batch(joined, batch_id, run_no, rejected=rejected_lines(parsed), bad_products=bad)
    return wh


def load_warehouse(spark: SparkSession, source_dir: str, target_dir: str, batch_id: int = 0,
                   replay: bool = False) -> DataFrame:
    """Load the extract set under ``source_dir`` into the warehouse at ``target_dir`` as one batch.

    Each delivery takes a batch id of its own, in ascending order: facts are added, and
    dimensions take the later batch's attributes. A batch that is already there is only
    loaded again as a stated ``replay``, which replaces it. Returns the fact table read back.
    """
    stored = Warehouse(spark, target_dir)
    if not replay and stored.has_batch(batch_id):
        raise ValueError(f"batch {batch_id} is already in {target_dir}; give a new batch_id or replay=True")
    wh = load_extracts(spark, read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                       read_products(spark, source_dir), target_dir, batch_id, run_no=batch_id)
    return wh.fact()


# The load written as one SQL statement over the raw extracts, used to check
# the DataFrame plan against an independent engine. Each CTE mirrors one
# cleaning or join step; a query's own SQL reads the ``fact`` CTE.
LOAD_STEPS_SQL = r"""
parsed AS (
  SELECT order_id, product_id, customer_id, time_id, seq, received_at,
    CASE
      WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND CAST(substr(order_ts, 12, 2) AS INT) <= 23 AND CAST(substr(order_ts, 15, 2) AS INT) <= 59
           AND CAST(substr(order_ts, 18, 2) AS INT) <= 59
        THEN try(make_timestamp(CAST(substr(order_ts, 1, 4) AS BIGINT), CAST(substr(order_ts, 6, 2) AS BIGINT),
                                CAST(substr(order_ts, 9, 2) AS BIGINT), CAST(substr(order_ts, 12, 2) AS BIGINT),
                                CAST(substr(order_ts, 15, 2) AS BIGINT), CAST(substr(order_ts, 18, 2) AS DOUBLE)))
      WHEN regexp_full_match(order_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
           AND CAST(regexp_extract(order_ts, ' ([0-9]+):', 1) AS INT) <= 23
           AND CAST(regexp_extract(order_ts, ':([0-9]+)$', 1) AS INT) <= 59
        THEN try(make_timestamp(CAST(regexp_extract(order_ts, '/([0-9]{4}) ', 1) AS BIGINT),
                                CAST(regexp_extract(order_ts, '^([0-9]+)/', 1) AS BIGINT),
                                CAST(regexp_extract(order_ts, '^[0-9]+/([0-9]+)/', 1) AS BIGINT),
                                CAST(regexp_extract(order_ts, ' ([0-9]+):', 1) AS BIGINT),
                                CAST(regexp_extract(order_ts, ':([0-9]+)$', 1) AS BIGINT), 0))
    END::TIMESTAMP AS order_time,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN try_cast(trim(quantity) AS INTEGER) END AS qty
  FROM pos_transactions
),
typed AS (
  SELECT *, CASE
      WHEN order_time IS NULL AND qty IS NULL THEN 'bad_date_and_quantity'
      WHEN order_time IS NULL THEN 'bad_date'
      WHEN qty IS NULL THEN 'bad_quantity' END AS reject_reason
  FROM parsed
),
clean_products AS (
  SELECT product_id, product_name,
    CASE WHEN product_price IS NULL THEN CAST(0 AS DECIMAL(10,2))
         WHEN regexp_full_match(replace(product_price, '$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN try_cast(replace(product_price, '$', '') AS DECIMAL(10,2)) END AS product_price,
    supplier_id, supplier_name, store_id, store_name
  FROM products_data
),
joined AS (
  SELECT t.order_id, t.order_time, t.customer_id, c.customer_name, t.qty, t.seq, t.product_id, m.product_name,
         m.product_price, m.supplier_id, m.supplier_name, m.store_id, m.store_name, c.gender, t.received_at
  FROM typed t
  JOIN customer_data c ON t.customer_id = c.customer_id
  JOIN clean_products m ON t.product_id = m.product_id
  WHERE t.reject_reason IS NULL AND m.product_price IS NOT NULL
),
fact AS (
  SELECT CAST(product_price * qty AS DECIMAL(18,2)) AS sales, product_id, supplier_id,
         CAST(order_time AS DATE) AS order_date, store_id, customer_id, order_id, qty AS quantity,
         CAST(product_price * qty AS DECIMAL(18,2)) AS total_sale
  FROM joined
)
"""

FACT_ROWS_SQL = "SELECT * FROM fact"


def latest_dimension_sql(key: str, attrs: str, source: str = "joined") -> str:
    """SQL for one dimension: the attributes of each key's greatest (seq, attrs) row."""
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs.split(", "))
    return (f"SELECT {key}, {attrs} FROM (SELECT {key}, {attrs}, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY seq DESC, {order}) AS rn FROM {source} WHERE {key} IS NOT NULL) "
            f"WHERE rn = 1")


DIM_PRODUCT_SQL = latest_dimension_sql("product_id", "product_name, product_price")
DIM_CUSTOMER_SQL = latest_dimension_sql("customer_id", "customer_name")
DIM_SUPPLIER_SQL = latest_dimension_sql("supplier_id", "supplier_name")
DIM_STORE_SQL = latest_dimension_sql("store_id", "store_name")
DIM_ORDER_SQL = latest_dimension_sql("order_id", "order_date",
                                     "(SELECT *, CAST(order_time AS DATE) AS order_date FROM joined)")


def over_load_steps(body: str, extra_ctes: str = "") -> str:
    """A complete SQL statement: the load steps, dimensions and ``extra_ctes`` as CTEs, then ``body``."""
    dims = ",\n".join(f"{name} AS ({sql})" for name, sql in (
        ("dim_product", DIM_PRODUCT_SQL), ("dim_customer", DIM_CUSTOMER_SQL), ("dim_supplier", DIM_SUPPLIER_SQL),
        ("dim_store", DIM_STORE_SQL), ("dim_order", DIM_ORDER_SQL)))
    extra = (",\n" + extra_ctes.strip()) if extra_ctes.strip() else ""
    return "WITH " + LOAD_STEPS_SQL.strip() + ",\n" + dims + extra + "\n" + body
