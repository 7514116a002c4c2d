"""Totals of both ledgers by reporting unit, funding source and description, at every level of detail.

The ledgers are summed once, at the finest level. The seven coarser ones are sums of those rows. A report at
any level reads a stored table instead of the ledgers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import TOTAL_TYPE
from ledgerflow.plans.refined import REFINED_LAYER
from ledgerflow.plans.trusted import load_rate, pipeline_ctes, trusted_frame
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import EXPORT_FILES, LEDGERS, LedgerSpec, read_table

BUDGET_CUBE = "budget_cube"
LEVELS = {"entity_code": "by_unit", "nome_fonte_recurso": "by_source", "description": "by_description"}


def summed(groups: GroupedData) -> DataFrame:
    return groups.agg(F.sum("lines").alias("lines"), F.sum("total").cast(TOTAL_TYPE).alias("total"))


def ledger_cube(trusted: DataFrame, files: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Lines and totals of one ledger at all eight levels; ``trusted`` has its rows with ``file_id``.

    A row's flags say which columns its level splits by; the others are null. Null values form groups of
    their own, as do the lines of files that aren't registered under the ledger.
    """
    units = files.where(F.col("ledger") == spec.ledger).select("file_id", "entity_code")
    finest = (
        trusted.join(F.broadcast(units), "file_id", "left")
        .groupBy("entity_code", "nome_fonte_recurso", F.col(spec.description).alias("description"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(spec.amount).cast(TOTAL_TYPE).alias("total"))
    )
    finest = LayerStore.fresh(trusted.sparkSession, "cube").overwrite(finest, REFINED_LAYER, f"{spec.ledger}_finest")
    # Most descriptions are rare, so each of their levels is about as large as the finest one; they share one shuffle.
    described = at_levels(finest.repartition("description"), [(True, False), (False, True), (False, False)])
    # The others are small: sums by unit and source, and the coarser ones from those.
    pairs = summed(finest.groupBy("entity_code", "nome_fonte_recurso")).withColumn("description", F.lit(None).cast("string"))
    parts = [
        finest.withColumns({flag: F.lit(True) for flag in LEVELS.values()}),
        described.withColumn("by_description", F.lit(True)),
        at_levels(pairs, [(True, True), (True, False), (False, True), (False, False)]).withColumn("by_description", F.lit(False)),
    ]
    return reduce(DataFrame.unionByName, parts).select(F.lit(spec.ledger).alias("ledger"), *LEVELS.values(), *LEVELS, "lines", "total")


def at_levels(rows: DataFrame, levels: list[tuple[bool, bool]]) -> DataFrame:
    """``rows`` summed within each description at ``levels``: whether to split by unit, and by source."""
    flags = F.array(*[F.struct(F.lit(unit).alias("by_unit"), F.lit(source).alias("by_source")) for unit, source in levels])
    placed = rows.select("*", F.inline(flags)).withColumns(
        {c: F.when(F.col(LEVELS[c]), F.col(c)) for c in ("entity_code", "nome_fonte_recurso")}
    )
    return summed(placed.groupBy("by_unit", "by_source", *LEVELS))


def budget_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the totals of both ledgers at every level."""
    files, rate = read_table(spark, data_dir, EXPORT_FILES), load_rate(spark, data_dir)
    cubes = [ledger_cube(trusted_frame(spark, data_dir, spec, rate=rate, keep_position=True), files, spec) for spec in LEDGERS]
    return LayerStore.for_dataset(spark, data_dir).overwrite(reduce(DataFrame.unionByName, cubes), REFINED_LAYER, BUDGET_CUBE)


def _cube_sql(spec: LedgerSpec) -> str:
    return f"""SELECT '{spec.ledger}' AS ledger, grouping(entity_code) = 0 AS by_unit, grouping(nome_fonte_recurso) = 0 AS by_source,
       grouping({spec.description}) = 0 AS by_description, entity_code, nome_fonte_recurso, {spec.description} AS description,
       count(*) AS lines, sum({spec.amount}) AS total
FROM trusted_{spec.ledger} t LEFT JOIN export_files f ON f.file_id = t.file_id AND f.ledger = '{spec.ledger}'
GROUP BY CUBE (entity_code, nome_fonte_recurso, {spec.description}) HAVING count(*) > 0"""


# DuckDB SQL stating what the cube holds, over views named as the landing tables.
BUDGET_CUBE_SQL = f"WITH {pipeline_ctes()}\n" + "\nUNION ALL\n".join(_cube_sql(spec) for spec in LEDGERS)
