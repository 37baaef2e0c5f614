"""Warehouse jobs: land raw files as bronze, refresh silver, publish gold views.

Layers live in one folder per input inside the session's warehouse
(``spark.sql.warehouse.dir``)::

    <warehouse>/marketlens/<input tag>/bronze/version-.../<table>/   Parquet
    <warehouse>/marketlens/<input tag>/silver/version-.../<table>/   Parquet
    <warehouse>/marketlens/<input tag>/gold.db                       the schema ``gold_<input tag>``

Every run writes a new version (see :mod:`marketlens.plans.versions`): what
earlier runs returned stays readable, a run that stops halfway leaves the tables
before it current, and a rerun on the same input ends in the same tables. Gold
is eight SQL views over one silver version: publishing copies no data. Each
input has a schema of its own.

Primary keys are checked on silver before any silver table is written. The
keyed silver tables are materialized once with ``checkpoint()`` so that the
check and the write read the same rows without cleaning twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.columns import fail_where
from marketlens.operators.materialize import shared_folder
from marketlens.plans.gold import GOLD_SQL_WITH, GOLD_VIEWS, Gold, view_sql
from marketlens.plans.silver import CLEANERS, SILVER_SQL_CTES
from marketlens.plans.versions import current_version, read_layer, read_version, row_counts, version_counts, write_version
from marketlens.schemas import LAYER_NAMES, PRIMARY_KEYS, RAW_SCHEMAS
from marketlens.sources.raw import read_raw, read_raw_csv, verify_schema

#: The table property of a gold view that names the silver version it reads.
SILVER_PROPERTY = "marketlens.silver"


class KeyViolation(ValueError):
    """A silver primary key is NULL or repeated."""


class NotPublished(LookupError):
    """The gold views of a schema are missing or were not published to the end."""


def input_tag(base_path: str) -> str:
    """A short name for the folder of raw tables ``base_path``.

    A path with a scheme is taken as it is; a local one counts from the root folder.
    """
    place = base_path.rstrip("/") if "://" in base_path else os.path.abspath(base_path)
    return hashlib.sha1(place.encode()).hexdigest()[:16]


def warehouse_path(spark: SparkSession, base_path: str) -> str:
    """The folder for tables made from the raw tables under ``base_path``.

    It lies in the session's warehouse (``spark.sql.warehouse.dir``) and lasts,
    so a later session finds the same tables and stream state.
    """
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/marketlens/{input_tag(base_path)}"


def gold_schema(base_path: str) -> str:
    """The schema that holds the gold views of the raw tables under ``base_path``."""
    return f"gold_{input_tag(base_path)}"


# ---------------------------------------------------------------- bronze


def raw_tables(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """The nine raw tables under their declared schemas, by bronze name.

    Every file's footer schema is compared with the declared one first, so a
    mismatching export fails before anything is written.
    """
    for raw in RAW_SCHEMAS:
        verify_schema(spark, base_path, raw)
    return {LAYER_NAMES[raw]: read_raw(spark, base_path, raw) for raw in RAW_SCHEMAS}


def land_bronze(spark: SparkSession, base_path: str, bronze_path: str) -> DataFrame:
    """Write the nine raw tables unchanged as a new version under ``bronze_path``; return their landed row counts."""
    return version_counts(spark, write_version(spark, bronze_path, raw_tables(spark, base_path)))


def bronze_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Land the raw tables under ``base_path`` as bronze tables; one row per table with rows landed."""
    return land_bronze(spark, base_path, f"{warehouse_path(spark, base_path)}/bronze")


def land_csv_exports(spark: SparkSession, exports_path: str, bronze_path: str) -> DataFrame:
    """Write the CSV exports ``<exports_path>/<raw table>.csv`` as a new bronze version; return what landed, by column.

    All headers are compared with the declared columns before anything is
    written. See :func:`read_raw_csv` for how fields are read.
    """
    tables = {LAYER_NAMES[raw]: read_raw_csv(spark, f"{exports_path}/{raw}.csv", raw) for raw in RAW_SCHEMAS}
    return landed_columns(read_version(spark, write_version(spark, bronze_path, tables), tuple(tables)))


def landed_columns(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per bronze table and column: rows, non-NULL values, distinct values and characters of text.

    Each column is counted by value first, which reads that column alone and
    combines frequent values before the shuffle.
    """
    parts = []
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    for raw, schema in RAW_SCHEMAS.items():
        for field in schema:
            value = F.col(field.name)
            by_value = bronze[LAYER_NAMES[raw]].groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
            is_text = isinstance(field.dataType, StringType)
            parts.append(by_value.agg(
                total("_n").alias("row_count"),
                total(F.when(value.isNotNull(), F.col("_n"))).alias("non_null_count"),
                F.count(value).alias("distinct_count"),
                (total(F.length(value) * F.col("_n")) if is_text else F.lit(None).cast("bigint")).alias("text_length"),
            ).select(F.lit(raw).alias("table_name"), F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- keys


def key_stats(tables: Mapping[str, DataFrame], layer: str) -> DataFrame:
    """Per keyed table: rows, NULL keys and distinct non-NULL keys on more than one row.

    One aggregation per table, grouped by its key with map-side partial counts,
    so a hot key (the NULL key included) collapses before the shuffle.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        per_key = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.lit(1))).alias("duplicate_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(layer).alias("layer"),
                F.lit(key).alias("key_column"),
                F.col("row_count").cast("bigint"),
                F.col("null_keys").cast("bigint"),
                F.col("duplicate_keys").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def assert_keys(stats: DataFrame) -> None:
    """Raise :class:`KeyViolation` if any row of ``stats`` has a NULL or repeated key (six rows are collected)."""
    bad = [r for r in stats.collect() if r.null_keys or r.duplicate_keys]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.key_column}: {r.null_keys} NULL, {r.duplicate_keys} repeated"
                           for r in bad)
        raise KeyViolation(f"primary key violation: {detail}")


def primary_key_check(spark: SparkSession, base_path: str) -> DataFrame:
    """NULL and repeated keys of the six keyed tables, raw and cleaned; evaluating it fails on a silver violation."""
    bronze = {LAYER_NAMES[raw]: read_raw(spark, base_path, raw) for raw in RAW_SCHEMAS}
    silver = clean_silver(bronze)
    stats = key_stats(bronze, "bronze").unionByName(key_stats(silver, "silver"))
    violated = (F.col("layer") == "silver") & ((F.col("null_keys") > 0) | (F.col("duplicate_keys") > 0))
    message = F.concat(F.lit("primary key violation in silver "), F.col("table_name"), F.lit("."), F.col("key_column"))
    return fail_where(stats, violated, message)


# ---------------------------------------------------------------- silver


def clean_silver(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The silver DataFrame of each bronze DataFrame, keyed by table name (lazy)."""
    return {LAYER_NAMES[raw]: clean(bronze[LAYER_NAMES[raw]]) for raw, clean in CLEANERS.items() if LAYER_NAMES[raw] in bronze}


def refresh_silver(spark: SparkSession, bronze: Mapping[str, DataFrame], silver_path: str) -> DataFrame:
    """Clean the ``bronze`` tables into a new silver version under ``silver_path``; return their row counts.

    The keyed tables are checkpointed (written to the checkpoint folder, not to
    silver), their keys checked, and only then is any silver table written.
    A violation raises :class:`KeyViolation` and leaves silver untouched.
    """
    shared_folder(spark)
    silver = clean_silver(bronze)
    for name in PRIMARY_KEYS.keys() & silver.keys():
        silver[name] = silver[name].checkpoint()
    assert_keys(key_stats(silver, "silver"))
    return version_counts(spark, write_version(spark, silver_path, silver))


def silver_refresh(spark: SparkSession, base_path: str) -> DataFrame:
    """Full refresh of the nine silver tables from the raw tables under ``base_path``."""
    bronze = {LAYER_NAMES[raw]: read_raw(spark, base_path, raw) for raw in RAW_SCHEMAS}
    return refresh_silver(spark, bronze, f"{warehouse_path(spark, base_path)}/silver")


# ---------------------------------------------------------------- gold


def publish_gold(spark: SparkSession, silver_path: str, schema: str, location: str | None = None, views: Sequence[str] = GOLD_VIEWS) -> DataFrame:
    """Create ``schema`` if absent and create or replace its ``views`` over the current version under ``silver_path``.

    Returns one row per view with the view's row count (evaluated when used).
    The dimensions select from tables whose key was checked unique before they
    were written, so their rows are distinct already.
    """
    version = current_version(spark, silver_path) or silver_path
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}{place}")
    sql = {view: view_sql(view, version) for view in views}
    for view in views:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{view} TBLPROPERTIES ('{SILVER_PROPERTY}' = '{version}') AS {sql[view]}")
    # Counted over the version, since the views may be published anew before the counts are read.
    return row_counts({view: spark.sql(sql[view]) for view in views}, "view_name")


def published_gold(spark: SparkSession, schema: str, views: Sequence[str] = GOLD_VIEWS) -> Gold:
    """The published ``views`` of ``schema`` as a ``Gold`` that every analysis accepts.

    Silver tables without a view, such as geolocation, come from the version
    that the views read. Views of several versions, left by a run that stopped,
    raise :class:`NotPublished`: publish again.
    """
    if not all(spark.catalog.tableExists(f"{schema}.{view}") for view in views):
        raise NotPublished(f"{schema} lacks gold views")
    found = {spark.sql(f"SHOW TBLPROPERTIES {schema}.{view} ('{SILVER_PROPERTY}')").first()["value"] for view in views}
    if len(found) > 1:
        raise NotPublished(f"the gold views of {schema} read several versions of silver")
    version = found.pop()
    return Gold(lambda name: spark.read.parquet(f"{version}/{name}")).replaced({view: spark.table(f"{schema}.{view}") for view in views})


def gold_publish(spark: SparkSession, base_path: str) -> DataFrame:
    """Refresh silver from the raw tables under ``base_path`` and publish the eight gold views over it."""
    root = warehouse_path(spark, base_path)
    silver_refresh(spark, base_path)
    return publish_gold(spark, f"{root}/silver", gold_schema(base_path), f"{root}/gold.db")


# ---------------------------------------------------------------- whole run


def warehouse_refresh(spark: SparkSession, base_path: str) -> DataFrame:
    """Bronze landing, silver refresh with key checks, gold publish; the per-layer row-count audit (26 rows)."""
    root = warehouse_path(spark, base_path)
    bronze = land_bronze(spark, base_path, f"{root}/bronze")
    silver = refresh_silver(spark, read_layer(spark, f"{root}/bronze"), f"{root}/silver")
    gold = publish_gold(spark, f"{root}/silver", gold_schema(base_path), f"{root}/gold.db").withColumnRenamed("view_name", "table_name")
    return (
        bronze.select(F.lit("bronze").alias("layer"), "table_name", "row_count")
        .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"))
        .unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count"))
    )


# ---------------------------------------------------------------- profile


def table_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Per raw table and column: position, declared type, table rows and the column's non-NULL rows.

    Each table is scanned once: a single aggregation counts all rows and every
    column's non-NULL values, then the one-row result is unpivoted.
    """
    parts = []
    for raw, schema in RAW_SCHEMAS.items():
        df = read_raw(spark, base_path, raw)
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(schema)]
        )
        cols = F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("column_position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null_count"),
            )
            for i, f in enumerate(schema)
        ])
        parts.append(
            counts.select(F.col("_rows").alias("row_count"), F.inline(cols)).select(
                F.lit(raw).alias("table_name"),
                "column_name",
                "column_position",
                "data_type",
                "row_count",
                "non_null_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views named after the raw tables, stating each job's output.


def _counts_sql(names: Mapping[str, str], name_col: str = "table_name", layer: str | None = None) -> str:
    layer_col = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL ".join(
        f"SELECT {layer_col}'{out}' AS {name_col}, count(*) AS row_count FROM {src}" for out, src in names.items()
    )


_BRONZE = {LAYER_NAMES[raw]: raw for raw in RAW_SCHEMAS}
_SILVER = {LAYER_NAMES[raw]: f"silver_{LAYER_NAMES[raw]}".replace("product_category_translation", "category_translation")
           for raw in RAW_SCHEMAS}
_GOLD = {v: v for v in GOLD_VIEWS}

BRONZE_LOAD_SQL = _counts_sql(_BRONZE)

SILVER_REFRESH_SQL = f"WITH {SILVER_SQL_CTES}\n{_counts_sql(_SILVER)}"

GOLD_PUBLISH_SQL = f"{GOLD_SQL_WITH}\n{_counts_sql(_GOLD, 'view_name')}"

WAREHOUSE_REFRESH_SQL = (
    f"{GOLD_SQL_WITH}\n{_counts_sql(_BRONZE, layer='bronze')}\nUNION ALL {_counts_sql(_SILVER, layer='silver')}"
    f"\nUNION ALL {_counts_sql(_GOLD, layer='gold')}"
)


def _key_sql(name: str, src: str, key: str, layer: str) -> str:
    return f"""SELECT '{name}' AS table_name, '{layer}' AS layer, '{key}' AS key_column,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE {key} IS NOT NULL AND n > 1) AS duplicate_keys
FROM (SELECT {key}, count(*) AS n FROM {src} GROUP BY 1) k"""


PRIMARY_KEY_CHECK_SQL = f"WITH {SILVER_SQL_CTES}\n" + "\nUNION ALL ".join(
    _key_sql(name, src, key, layer)
    for name, key in PRIMARY_KEYS.items()
    for layer, src in (("bronze", _BRONZE[name]), ("silver", _SILVER[name]))
)

LANDED_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{raw}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, count({f.name}) AS non_null_count, "
    f"count(DISTINCT {f.name}) AS distinct_count, "
    + (f"CAST(coalesce(sum(length({f.name})), 0) AS BIGINT)" if isinstance(f.dataType, StringType) else "CAST(NULL AS BIGINT)")
    + f" AS text_length FROM {raw}"
    for raw, schema in RAW_SCHEMAS.items()
    for f in schema
)

TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{raw}' AS table_name, '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS column_position, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, count({f.name}) AS non_null_count FROM {raw}"
    for raw, schema in RAW_SCHEMAS.items()
    for i, f in enumerate(schema)
)
