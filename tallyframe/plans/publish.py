"""Publishing tables so that one statement moves readers of all of them to a new release.

Every published table keeps its versions in one *store*, a Parquet table partitioned by release.
Readers use a view that filters the store by the release that a one-row view, the *pointer*,
names for it.  Writing a release adds a partition, which nobody sees yet.  Replacing the
pointer then publishes any number of tables at once, so a process killed between any two statements leaves
all tables on one release.  Spark reads the pointer while planning, so a query reads the files of one release only.

Two processes that publish at the same moment may undo each other's change of the pointer; run one at a time.
``prune`` removes older releases that this process has written; those of other processes are
listed by ``stored_releases`` for an operator to remove.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import run_id

POINTER_DB, POINTER = "releases", "current_release"


@dataclass(frozen=True)
class StagedTable:
    """A written release of a table, which readers see once it is promoted."""

    database: str
    table: str
    store: str
    release: str
    columns: tuple[str, ...]
    rows: int
    counts: dict[str, int] = field(default_factory=dict, compare=False)

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"

    def read(self, spark: SparkSession) -> DataFrame:
        """This release's rows, published or not."""
        return spark.table(f"`{self.database}`.`{self.store}`").where(F.col("release") == self.release).select(*self.columns)


# Releases written and releases published by this process, oldest first, per table name.
_WRITTEN: dict[str, list[StagedTable]] = {}
_PUBLISHED: dict[str, list[StagedTable]] = {}


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the namespace if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def store_folder(spark: SparkSession, database: str, store: str) -> str:
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{store}"


def stage(
    df: DataFrame,
    database: str,
    table: str,
    partition_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    sort_within: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
    source: str = "",
) -> StagedTable:
    """Write ``df`` as a new release of a table; readers do not see it yet.

    Rows, and any further aggregates in ``counts``, are observed during the write
    itself, so no second pass is needed.  ``columns`` are those that readers will see (all by
    default).  ``source`` can name what the rows were made from, so that ``find`` meets them again.
    Tables with other columns than before get a store of their own.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    store = f"{table}__{sha256(f'{layout}|{list(partition_by)}'.encode()).hexdigest()[:8]}"
    release = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}_{source}_{run_id()}"
    folder = store_folder(spark, database, store)

    observation = Observation(f"{database}_{table}_{release}")
    extra = [value.alias(name) for name, value in (counts or {}).items()]
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), *extra)
    if sort_within:
        observed = observed.sortWithinPartitions(*sort_within)
    observed.write.partitionBy(*partition_by).parquet(f"{folder}/release={release}")
    parts = ", ".join(["release", *[f"`{c}`" for c in partition_by]])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{store}` ({layout}, release string) "
        f"USING parquet PARTITIONED BY ({parts}) LOCATION '{folder}'"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE `{database}`.`{store}` RECOVER PARTITIONS")
    else:
        spark.sql(f"ALTER TABLE `{database}`.`{store}` ADD IF NOT EXISTS PARTITION (release='{release}')")
    found = observation.get
    staged = StagedTable(database, table, store, release, tuple(columns or df.columns), int(found["rows"]), dict(found))
    _WRITTEN.setdefault(staged.name, []).append(staged)
    return staged


def pointed(spark: SparkSession) -> dict[str, str]:
    """The published release of each table."""
    if not table_exists(spark, POINTER_DB, POINTER):
        return {}
    return spark.table(f"{POINTER_DB}.{POINTER}").first().asDict()


def point(spark: SparkSession, releases: Mapping[str, str]) -> None:
    """Publish these releases in one statement."""
    ensure_database(spark, POINTER_DB)
    row = ", ".join(f"'{release}' AS `{name}`" for name, release in sorted(releases.items()))
    spark.sql(f"CREATE OR REPLACE VIEW `{POINTER_DB}`.`{POINTER}` AS SELECT {row}")


def reader_sql(staged: StagedTable, release: str | None = None) -> str:
    """What readers select: the pointer's release, or a given one."""
    columns = ", ".join(f"`{c}`" for c in staged.columns)
    wanted = f"'{release}'" if release else f"(SELECT `{staged.name}` FROM `{POINTER_DB}`.`{POINTER}`)"
    return f"SELECT {columns} FROM `{staged.database}`.`{staged.store}` WHERE release = {wanted}"


def promote(spark: SparkSession, *tables: StagedTable) -> None:
    """Let readers see these releases, all from one statement on.

    Only when a table is new or has other columns than before, its view must change, too: it then
    names its release itself until the pointer does.
    """
    before = pointed(spark)
    changed = [t for t in tables if view_definition(spark, t.database, t.table) != reader_sql(t)]
    for table in changed:
        publish_view(spark, table.database, table.table, reader_sql(table, table.release))
    point(spark, before | {t.name: t.release for t in tables})
    for table in changed:
        publish_view(spark, table.database, table.table, reader_sql(table))
    for table in tables:
        _PUBLISHED.setdefault(table.name, []).append(table)


def view_definition(spark: SparkSession, database: str, view: str) -> str | None:
    """The SELECT behind a published view, or None when there is no such view."""
    if not table_exists(spark, database, view):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{view}`").where("col_name = 'View Text'").collect()
    return rows[0]["data_type"]


def prune(spark: SparkSession, name: str, keep: int = 2) -> None:
    """Remove what this process wrote under ``name``, but for the last ``keep`` releases it published."""
    if keep < 1:
        raise ValueError("the current release must be kept")
    kept = _PUBLISHED.get(name, [])[-keep:]
    for old in _WRITTEN.get(name, []):
        if old not in kept:
            spark.sql(f"ALTER TABLE `{old.database}`.`{old.store}` DROP IF EXISTS PARTITION (release='{old.release}')")
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{store_folder(spark, old.database, old.store)}/release={old.release}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _WRITTEN[name], _PUBLISHED[name] = list(kept), list(kept)


def stored_releases(spark: SparkSession, table: StagedTable) -> DataFrame:
    """Releases found in a table's store, whichever process wrote them.

    Columns: ``table_name``, ``version_rank`` (1 for the newest), ``is_current``, ``row_count``, ``size_bytes``
    and ``written_at``.  Listing reads file names and Parquet footers, and changes nothing.
    """
    folder = store_folder(spark, table.database, table.store)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    release = F.regexp_extract("path", "/release=([^/]+)/", 1).alias("release")
    sizes = files.select(release, "length", "modificationTime").groupBy("release").agg(
        F.sum("length").alias("size_bytes"), F.max("modificationTime").alias("written_at")
    )
    rows = spark.read.parquet(folder).groupBy(F.col("release").cast("string").alias("release")).agg(F.count("*").alias("row_count"))
    newest_first = F.row_number().over(Window.orderBy(F.desc("release")))
    return sizes.join(rows, "release", "left").select(
        F.lit(table.table).alias("table_name"), newest_first.alias("version_rank"),
        (F.col("release") == F.lit(pointed(spark).get(table.name))).alias("is_current"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "size_bytes", "written_at",
    )


def find(spark: SparkSession, database: str, table: str, source: str) -> StagedTable | None:
    """The newest release that this process has written from a source, if it is still stored."""
    return next((t for t in reversed(_WRITTEN.get(f"{database}.{table}", [])) if t.release.split("_")[1] == source), None)


def publish(df: DataFrame, database: str, table: str, **kwargs) -> StagedTable:
    """Stage and immediately promote a table."""
    staged = stage(df, database, table, **kwargs)
    promote(df.sparkSession, staged)
    return staged


def publish_view(spark: SparkSession, database: str, view: str, select_sql: str) -> None:
    """Publish a view defined by a SELECT over published tables."""
    ensure_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS {select_sql}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def read(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read the published release of a table through its view."""
    return spark.table(f"`{database}`.`{table}`")
