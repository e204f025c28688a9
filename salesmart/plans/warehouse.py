"""The warehouse model: source tables -> clean staging -> dimensions -> facts, built on demand.

``Warehouse`` holds one lazily built DataFrame per table. With ``materialize=True`` (the default when
the session has a checkpoint folder) each table is written once as Parquet under a fresh run folder in
the shared work folder and read back, so later queries scan columnar files with pushdown instead of
replaying the whole lineage, and a lost executor only recomputes from the last written table.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..sources.tables import read_table
from . import clean as C
from . import star as S

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def as_date(value: dt.date | str | None, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


class Warehouse:
    """Tables of one warehouse build over one set of source tables."""

    def __init__(
        self,
        spark: SparkSession,
        sources: str | Mapping[str, DataFrame],
        as_of: dt.date | str | None = None,
        materialize: bool | None = None,
    ):
        self.spark = spark
        self.as_of = as_date(as_of)
        self._sources = sources
        self._tables: dict[str, DataFrame] = {}
        if materialize is None:
            materialize = bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))
        self.materialize = materialize
        self._run_dir: str | None = None
        self._lock = threading.RLock()
        self._table_locks: dict[str, threading.Lock] = {}

    # -- sources -------------------------------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        if isinstance(self._sources, str):
            return read_table(self.spark, self._sources, name)
        return self._sources[name]

    def _table(self, name: str, build: Callable[[], DataFrame], persist: bool = True,
               cluster_by: tuple[str, ...] = ()) -> DataFrame:
        with self._lock:
            if name in self._tables:
                return self._tables[name]
            lock = self._table_locks.setdefault(name, threading.Lock())
            if self.materialize and persist and self._run_dir is None:
                self._run_dir = new_run_dir(self.spark, "warehouse")
        with lock:
            if name not in self._tables:
                df = build()
                if self.materialize and persist:
                    path = f"{self._run_dir}/{name}"
                    if cluster_by:
                        # files and row groups cover narrow ranges of these columns, so range filters on
                        # them skip most of the data through Parquet statistics
                        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
                        df = df.repartitionByRange(parts, *cluster_by).sortWithinPartitions(*cluster_by)
                    df.write.mode("overwrite").parquet(path)
                    df = self.spark.read.schema(df.schema).parquet(path)
                self._tables[name] = df
        return self._tables[name]

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A further table of this build, made by ``build`` when first asked for."""
        return self._table(name, build)

    # tables that only depend on sources, then on those, and so on: each layer can be built concurrently
    LAYERS = (
        ("clean_customers", "clean_suppliers", "latest_products", "dedup_orders", "clean_order_lines",
         "clean_status_history"),
        ("dim_order_status", "dim_ship_mode", "dim_date", "dim_geography", "keyed_orders"),
        ("sales_wide", "fact_status_transition", "fact_inventory_snapshot"),
        ("fact_sales",),
    )

    def build(self, tables: Iterable[str] | None = None, parallelism: int = 4) -> "Warehouse":
        """Build (and write) the warehouse tables, running independent tables as concurrent Spark jobs."""
        wanted = set(tables) if tables is not None else None
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for layer in self.LAYERS:
                names = [n for n in layer if wanted is None or n in wanted]
                list(pool.map(lambda n: getattr(self, n), names))
        return self

    # -- clean staging -------------------------------------------------------------------------------
    @property
    def clean_customers(self) -> DataFrame:
        return self._table("clean_customers", lambda: C.clean_customers(self.source("customer_snapshots")))

    @property
    def clean_suppliers(self) -> DataFrame:
        return self._table("clean_suppliers", lambda: C.clean_suppliers(self.source("supplier_snapshots")))

    @property
    def latest_products(self) -> DataFrame:
        return self._table("latest_products", lambda: C.latest_products(self.source("product_snapshots")))

    @property
    def clean_products(self) -> DataFrame:
        return self._table("clean_products", lambda: C.clean_products_from_latest(self.latest_products), persist=False)

    @property
    def dedup_orders(self) -> DataFrame:
        return self._table("dedup_orders", lambda: C.dedup_orders(self.source("order_snapshots")))

    @property
    def clean_orders(self) -> DataFrame:
        return self._table("clean_orders", lambda: C.clean_orders(self.dedup_orders), persist=False)

    @property
    def rejected_orders(self) -> DataFrame:
        return self._table("rejected_orders", lambda: C.reject_bad_dates(self.dedup_orders), persist=False)

    @property
    def clean_order_lines(self) -> DataFrame:
        return self._table("clean_order_lines", lambda: C.clean_order_lines(self.source("order_line_snapshots")))

    @property
    def clean_status_history(self) -> DataFrame:
        return self._table("clean_status_history", lambda: C.clean_status_history(self.source("status_history")))

    # -- dimensions ----------------------------------------------------------------------------------
    @property
    def dim_customer(self) -> DataFrame:
        return self._table("dim_customer", lambda: S.dim_customer(self.clean_customers, self.as_of), persist=False)

    @property
    def dim_supplier(self) -> DataFrame:
        return self._table("dim_supplier", lambda: S.dim_supplier(self.clean_suppliers, self.as_of), persist=False)

    @property
    def dim_product(self) -> DataFrame:
        return self._table("dim_product", lambda: S.dim_product(self.clean_products, self.as_of), persist=False)

    @property
    def dim_order_status(self) -> DataFrame:
        return self._table("dim_order_status", lambda: S.dim_order_status(self.clean_orders, self.clean_status_history))

    @property
    def dim_ship_mode(self) -> DataFrame:
        return self._table("dim_ship_mode", lambda: S.dim_ship_mode(self.clean_orders))

    @property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date", lambda: S.dim_date(self.clean_orders, self.clean_status_history, self.as_of))

    @property
    def dim_geography(self) -> DataFrame:
        return self._table("dim_geography", lambda: S.dim_geography(self.clean_orders))

    # -- facts ---------------------------------------------------------------------------------------
    @property
    def keyed_orders(self) -> DataFrame:
        return self._table("keyed_orders", lambda: S.order_keys(self.clean_orders, self.dim_customer))

    @property
    def fact_sales(self) -> DataFrame:
        return self._table("fact_sales", lambda: self.sales_wide.select(*S.FACT_SALES_COLUMNS), persist=False)

    @property
    def sales_wide(self) -> DataFrame:
        return self._table("sales_wide", lambda: S.sales_wide(
            self.clean_order_lines, self.keyed_orders, S.product_keys(self.dim_product, self.dim_supplier), self.dim_date,
            self.dim_geography, self.dim_ship_mode, self.dim_order_status), cluster_by=("order_date_key", "order_id"))

    @property
    def fact_status_transition(self) -> DataFrame:
        return self._table("fact_status_transition",
                           lambda: S.fact_status_transition(self.clean_status_history, self.keyed_orders))

    @property
    def fact_inventory_snapshot(self) -> DataFrame:
        return self._table("fact_inventory_snapshot",
                           lambda: S.fact_inventory_snapshot(self.clean_products, self.dim_supplier, self.as_of))

    def fork(self, replace: Mapping[str, DataFrame] | None = None) -> "Warehouse":
        """A view sharing the tables built so far (some optionally replaced) but none of the derived
        results kept with ``memo``. With some rows of the sales fact in its place, ``sales_wide`` has those rows."""
        other = Warehouse(self.spark, self._sources, self.as_of, self.materialize)
        other._run_dir = self._run_dir
        with self._lock:
            other._tables = {n: self._tables[n] for layer in self.LAYERS for n in layer if n in self._tables}
            for n in ("latest_products", "clean_products", "clean_orders", "rejected_orders", "dim_customer",
                      "dim_supplier", "dim_product"):
                if n in self._tables:
                    other._tables[n] = self._tables[n]
        replace = dict(replace or {})
        if "fact_sales" in replace:
            rows = replace["fact_sales"].select("order_id", "row_id")
            replace.setdefault("sales_wide", self.sales_wide.join(rows, ["order_id", "row_id"], "left_semi"))
        other._tables.update(replace)
        return other

    def memo(self, name: str, build: Callable[[], object]):
        """Keep a derived result (DataFrame or small value) for the life of this build."""
        with self._lock:
            lock = self._table_locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._tables:
                self._tables[name] = build()
        return self._tables[name]


def run_date(wh: Warehouse, as_of=None) -> dt.date:
    """The date a query counts back from: its own, or else that of the warehouse."""
    return wh.as_of if as_of is None else as_date(as_of)


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Number and bytes of the files in a folder of tables, and when each table last changed, to notice new data.

    The files are counted in one call outside Python, whatever their number.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    total = fs.getContentSummary(path)
    return total.getFileCount(), total.getLength(), tuple(table.getModificationTime() for table in fs.listStatus(path))


_BUILDS: list[tuple[SparkSession, object, dt.date, Warehouse]] = []
_BUILDS_LOCK = threading.Lock()


def warehouse(spark: SparkSession, source, as_of=None) -> Warehouse:
    """The warehouse over ``source`` (a folder of raw tables, a dict of DataFrames or a Warehouse).

    Builds over the same folder and run date are shared within a session while the folder's files stay the
    same, so a series of queries loads the warehouse once.
    """
    if isinstance(source, Warehouse):
        return source
    day = as_date(as_of)
    if not isinstance(source, str):
        return Warehouse(spark, source, day)
    state = source, folder_state(spark, source)
    with _BUILDS_LOCK:
        for s, src, d, wh in _BUILDS:
            if s is spark and src == state and d == day:
                return wh
        wh = Warehouse(spark, source, day)
        _BUILDS.append((spark, state, day, wh))
        return wh
