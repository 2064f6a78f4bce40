"""A warehouse's tables by name: ``SELECT * FROM core.game``, ``SHOW TABLES IN audit``, ``DESCRIBE core.pbp``.

Opening a warehouse enters its folders in Spark's session catalog as external tables, with their stored schemas.
That needs no server, copies nothing, and can be repeated in any later session from the location alone. From then
on, every batch job of this library that writes a table renews its entry. One that a running stream fills needs
``REFRESH TABLE``, or another call of ``warehouse_sql``.

The schema names are fixed, so an application has one warehouse open at a time. A DataFrame stays bound to the
files that its query was resolved against.
"""

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from chalkline.scratch import new_scratch_path
from chalkline.sources.datasets import SCHEMAS, list_tables, table_path
from chalkline.sources.run_events import runs_from_events_sql
from chalkline.sources.store import Store
from chalkline.sources.tables import describe_table, build_location_glob, read_table

logger = logging.getLogger(__name__)

# Session config key for the open warehouse's path, and the table comment that marks entries owned by this library.
OPEN_WAREHOUSE_KEY = "chalkline.warehouse"
CATALOG_ENTRY_MARKER = "Chalkline warehouse table"

# Runs are logged as events and exposed through a view that applies those events to the stored run records.
RUNS_VIEW = "audit.ingest_run"
STORED_RUNS = "audit.ingest_run_stored"
RUN_EVENTS = "audit.run_event"


def _drop_catalog_entry(spark: SparkSession, name: str) -> None:
    """Drop an external table or view registered by this library. No data files are deleted."""
    if spark.catalog.tableExists(name):
        entry = spark.catalog.getTable(name)
        if entry.description != CATALOG_ENTRY_MARKER or entry.tableType not in (
            "EXTERNAL",
            "VIEW",
        ):
            raise ValueError(
                f"the catalog has a table {name} of its own, which is not replaced"
            )
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")


def _register_table(spark: SparkSession, warehouse: str, name: str) -> None:
    table_dir = table_path(warehouse, name)
    entry_name = STORED_RUNS if name == RUNS_VIEW else name
    metadata = describe_table(spark, table_dir)
    schema = (
        read_table(spark, table_dir).schema
        if metadata.schema is None
        else metadata.schema
    )
    subpaths = [
        path.removeprefix(f"{table_dir}/")
        for path in metadata.paths
        if path != table_dir
    ]
    _drop_catalog_entry(spark, entry_name)
    spark.catalog.createTable(
        entry_name,
        build_location_glob(table_dir, subpaths),
        "parquet",
        schema,
        CATALOG_ENTRY_MARKER,
    )

    if entry_name in (STORED_RUNS, RUN_EVENTS):
        base_table = STORED_RUNS if spark.catalog.tableExists(STORED_RUNS) else None
        query = f"SELECT * FROM {base_table}"
        if spark.catalog.tableExists(RUN_EVENTS):
            runs_sql = runs_from_events_sql(
                RUN_EVENTS,
                base_table,
                spark.table(base_table).columns if base_table else [],
                False,
            )
            query = f"SELECT * EXCEPT (is_touched) FROM ({runs_sql})"
        _drop_catalog_entry(spark, RUNS_VIEW)
        spark.sql(
            f"CREATE VIEW {RUNS_VIEW} COMMENT '{CATALOG_ENTRY_MARKER}' AS {query}"
        )


def close_warehouse(spark: SparkSession) -> None:
    """Unregister the tables and views of the open warehouse, if any. Data files are left untouched."""
    spark.conf.unset(OPEN_WAREHOUSE_KEY)
    for schema in filter(spark.catalog.databaseExists, SCHEMAS):
        for entry in spark.catalog.listTables(schema):
            if entry.description == CATALOG_ENTRY_MARKER:
                _drop_catalog_entry(spark, f"{schema}.{entry.name}")


def open_warehouse(spark: SparkSession, warehouse: str) -> list[str]:
    """Register each warehouse table in the session catalog as ``schema.table`` and return the registered names.

    Any previously open warehouse is closed first. A table that cannot be opened is skipped with a warning so that
    the others remain available. A name conflict with a table not registered by this library raises an error.
    """
    store = Store(spark, warehouse)
    if not store.exists(warehouse):
        raise FileNotFoundError(warehouse)
    warehouse = store.full_name(warehouse)
    close_warehouse(spark)
    for schema in SCHEMAS:
        # Dropping a schema deletes its location, so it must not point at the warehouse directory.
        location = re.sub(r"['\\]", r"\\\g<0>", new_scratch_path(spark, schema))
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")

    registered_names = set()
    for name in list_tables(spark, warehouse):
        try:
            _register_table(spark, warehouse, name)
            registered_names |= {name, RUNS_VIEW} if name == RUN_EVENTS else {name}
        except (PySparkException, Py4JJavaError) as error:
            logger.warning("Cannot open %s: %s", name, str(error).splitlines()[0])
    spark.conf.set(OPEN_WAREHOUSE_KEY, warehouse)
    return sorted(registered_names)


def refresh_catalog_entry(spark: SparkSession, table: str) -> None:
    """Re-register a table after a write to pick up its current data and schema, if its warehouse is open."""
    if warehouse := spark.conf.get(OPEN_WAREHOUSE_KEY, None):
        root_dir, schema, name = Store(spark, table).full_name(table).rsplit("/", 2)
        if (
            root_dir == warehouse.rstrip("/")
            and schema in SCHEMAS
            and spark.catalog.databaseExists(schema)
        ):
            _register_table(spark, root_dir, f"{schema}.{name}")


def warehouse_sql(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Run SQL against the current state of the warehouse, including data loaded by other applications.

    Each call reopens the warehouse, which lists its directories. To run many queries in a row, call
    ``open_warehouse`` once and use ``spark.sql``.
    """
    open_warehouse(spark, warehouse)
    return spark.sql(query)
