"""Star-schema storage on plain columnar files.

Each table is a folder below the warehouse root. Without a transactional table
format, the operations are built so that every step is safe to repeat:

* dimensions grow by an insert-only merge (anti join on the natural key,
  null-safe, then append), so a rerun adds nothing;
* the fact is partitioned by ``load_year`` and a year is written with dynamic
  partition overwrite, so a reload replaces exactly that year and an
  unfinished write leaves only an invisible staging folder;
* a fact is stored with the fields that its key is made of, and reads hash them;
* a load log records each year whose fact write committed, which is how a
  stopped backfill knows where to resume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.keys import fact_key
from airloom.schemas import DIMENSIONS, FACT_KEY_PART_FIELDS, WAREHOUSE_SCHEMAS

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("load_year", T.IntegerType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("completed_at", T.TimestampNTZType()),
])


#: Facts as written, without their key.
STORED_FACT_SCHEMA = T.StructType(WAREHOUSE_SCHEMAS["fact_aqs"].fields[1:] + FACT_KEY_PART_FIELDS)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored rows with their fact key and the fields it is made of; a key that was stored itself is taken as it is."""
    rows = spark.read.schema(T.StructType(schema.fields + FACT_KEY_PART_FIELDS)).parquet(path)
    return rows.withColumn("fact_surr_key", F.coalesce("fact_surr_key", fact_key()))


class Warehouse:
    """The six dimensions, the fact and the load log below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- setup -----------------------------------------------------------
    def create_star_tables(self) -> "Warehouse":
        """Create any missing table empty; existing tables are kept (never dropped)."""
        from concurrent.futures import ThreadPoolExecutor

        missing = [n for n in (*WAREHOUSE_SCHEMAS, "load_log") if not self.exists(n)]
        with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
            for f in [pool.submit(self._write_empty, n, "append") for n in missing]:
                f.result()
        return self

    def reset_tables(self, names: tuple[str, ...] = ("fact_aqs",)) -> "Warehouse":
        """Run the setup again: the named tables are emptied, missing ones created and all others kept.

        Dimension members keep their keys, so keys stored elsewhere stay valid. With the facts, the load log
        is emptied too: a resumed backfill then loads every year again.
        """
        for name in names:
            if self.exists(name):
                self._write_empty(name, "overwrite")
        if "fact_aqs" in names and self.exists("load_log"):
            self._write_empty("load_log", "overwrite")
        return self.create_star_tables()

    def _write_empty(self, name: str, mode: str) -> None:
        writer = self.spark.createDataFrame([], dict(WAREHOUSE_SCHEMAS, fact_aqs=STORED_FACT_SCHEMA, load_log=LOAD_LOG_SCHEMA)[name]).write.mode(mode)
        (writer.partitionBy("load_year") if name == "fact_aqs" else writer).parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # -- reads -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name == "fact_aqs":
            return self.fact_with_parts().select(*WAREHOUSE_SCHEMAS[name].fieldNames())
        schema = WAREHOUSE_SCHEMAS.get(name, LOAD_LOG_SCHEMA if name == "load_log" else None)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def fact(self) -> DataFrame:
        return self.table("fact_aqs")

    def fact_with_parts(self) -> DataFrame:
        """The facts with the fields that their key is made of."""
        return read_keyed(self.spark, self.path("fact_aqs"), WAREHOUSE_SCHEMAS["fact_aqs"])

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in DIMENSIONS}

    # -- writes ------------------------------------------------------------
    def insert_missing(self, name: str, members: DataFrame, natural_key: list[str], null_safe: bool = True) -> None:
        """Insert-only merge: append members whose natural key is not stored yet.

        With ``null_safe`` (the default) keys match null to null, so a member
        with a null attribute is stored once; ``null_safe=False`` compares with
        plain equality, under which such a member is offered again on every
        load. Columns are put in table order before the append.
        """
        stored = self.table(name).select(*natural_key)
        if null_safe:
            cond = [members[k].eqNullSafe(stored[k]) for k in natural_key]
        else:
            cond = [members[k] == stored[k] for k in natural_key]
        new = members.join(stored, cond, "left_anti")
        schema = WAREHOUSE_SCHEMAS[name]
        new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(
            self.path(name)
        )

    def replace_fact_year(self, facts: DataFrame, year: int, replace_year: bool = True) -> None:
        """Write one year's facts, replacing that ``load_year`` partition only.

        ``replace_year=False`` appends instead, so a rerun adds the year again.
        """
        schema = STORED_FACT_SCHEMA
        rows = facts.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).where(
            F.col("load_year") == F.lit(int(year)))
        if not replace_year:
            rows.write.mode("append").option("compression", "zstd").partitionBy("load_year").parquet(self.path("fact_aqs"))
            return
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("load_year")
            .parquet(self.path("fact_aqs"))
        )

    def clear_fact_year(self, year: int) -> None:
        """Leave a year without facts, for a year whose readings are gone: writing no rows would keep the old ones."""
        columns = T.StructType([f for f in STORED_FACT_SCHEMA.fields if f.name != "load_year"])
        self.spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{self.path('fact_aqs')}/load_year={int(year)}")

    def record_year(self, year: int, fact_rows: int) -> None:
        row = [(int(year), int(fact_rows), _dt.datetime.now())]
        self.spark.createDataFrame(row, LOAD_LOG_SCHEMA).write.mode("append").parquet(self.path("load_log"))

    def completed_years(self) -> set[int]:
        return {r[0] for r in self.table("load_log").select("load_year").distinct().collect()}

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace a whole table (the earlier full-rebuild loader and marts)."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))


def refresh_mart(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Create or replace a stored, partitioned query result (a data mart); returns the stored rows.

    Folders are named by copies of the partition columns (``<name>_part``). The
    columns themselves stay in the files, since a folder name keeps neither an
    empty text nor the type. A rebalance on the partition columns keeps one or a
    few files per mart partition instead of one per task and partition.
    """
    parts = {f"{c}_part": F.col(c) for c in partition_by}
    (
        df.withColumns(parts).hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy(*parts)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
