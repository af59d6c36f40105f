"""Copy tables to and from a relational database, for teams that still use one as their data store."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tritally.database.connection import Database
from tritally.operators.constraints import Constraints
from tritally.operators.master import COMBO_KEY, ELEMENT_KEY, ORG_UNIT_KEY
from tritally.schemas import FACT_KEY, SCHEMAS, get_column_names
from tritally.sources.metadata import MAX_CHARACTERS
from tritally.sources.tables import Tables

# Session settings under this prefix are Spark JDBC options: `url`, `user`, `password` and so on.
DATABASE_CONF_PREFIX = "spark.tritally.database."

# Upsert key for each table that can be exported to a database.
UPSERT_KEYS = {
    "data_values": FACT_KEY,
    "ndw_facts": ("ndw_id",),
    "analytics_facts": ("fact_id",),
    "load_ledger": ("attempt_id",),
    "data_elements": ELEMENT_KEY,
    "category_combos": COMBO_KEY,
    "org_units": ORG_UNIT_KEY,
    **{
        f"{system}_{kind}": ("data_id",)
        for system in ("khis", "datim")
        for kind in ("master", "wide_master")
    },
}


def get_key_constraints(table: str) -> Constraints:
    """Return the key constraints for an exported table: its row id, or source system and id for a lookup table."""
    key = tuple(UPSERT_KEYS[table]) if table != "data_values" else ("data_id",)
    return Constraints(
        key,
        lengths=dict.fromkeys(key, MAX_CHARACTERS) if "source_system" in key else {},
    )


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database specified in the session configuration."""
    options = {
        name.removeprefix(DATABASE_CONF_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(DATABASE_CONF_PREFIX)
    }
    if "url" not in options:
        raise ValueError(
            f"Set {DATABASE_CONF_PREFIX}url to a database that all executors can reach."
        )
    return Database(options.pop("url"), options)


def get_database_or_in_memory(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new in-memory database in local mode.

    The fallback uses Spark's bundled Derby. It is visible only to this process and is lost when the process exits.
    """
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if is_local_mode and spark.conf.get(f"{DATABASE_CONF_PREFIX}url", None) is None:
        # Derby errors surface as exceptions, so suppress the log file it would write to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return Database(
            f"jdbc:derby:memory:tritally{uuid.uuid4().hex};create=true", connections=4
        )
    return get_configured_database(spark)


def transfer_table(
    df: DataFrame,
    database: Database,
    table: str,
    id_column: str,
    constraints: Constraints = Constraints(),
) -> DataFrame:
    """Overwrite the database `table` with `df` and read it back in parallel, range-partitioned on `id_column`."""
    database.replace(table, df, constraints)
    return database.read_table(df.sparkSession, table, id_column).select(df.columns)


def read_stored_table(
    spark: SparkSession, database: Database, name: str, query: str | None = None
) -> DataFrame:
    """Read an input table from the database and cast it to its declared schema. Use `query` to alias its columns."""
    columns = get_column_names(name)
    df = database.read_query(
        spark, query or f"SELECT * FROM {name}", columns[0]
    ).select(*columns)
    return df.to(StructType.fromDDL(SCHEMAS[name]))


def database_table_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse facts to `ndw_facts` in the session's database and read them back."""
    facts_df = Tables(spark, data_dir)["ndw_facts"]
    return transfer_table(
        facts_df,
        get_database_or_in_memory(spark),
        "ndw_facts",
        "ndw_id",
        get_key_constraints("ndw_facts"),
    )
