"""How funding-source codes and names relate across the trusted ledgers.

Names are the join key of the consolidation, so names that differ only in
spelling split one source, and names carried by several codes double-count
revenue. These reports work on distinct (code, name) pairs, which are few
compared with the ledger lines they come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.labels import fold_name
from ledgerflow.operators.graph import connected_components
from ledgerflow.plans.reports import _trusted_pair
from ledgerflow.plans.trusted import pipeline_ctes

ID = "id_fonte_recurso"
NAME = "nome_fonte_recurso"


def code_name_pairs(*trusted: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs over the given ledgers, nulls included."""
    pairs = [t.select(ID, NAME) for t in trusted]
    out = pairs[0]
    for p in pairs[1:]:
        out = out.unionByName(p)
    return out.distinct()


def name_variants(pairs: DataFrame) -> DataFrame:
    """Folded names shared by two or more distinct exact names."""
    names = pairs.where(F.col(NAME).isNotNull()).select(NAME).distinct()
    return (
        names.withColumn("folded_name", fold_name(F.col(NAME)))
        .groupBy("folded_name")
        .agg(F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_list(NAME)).alias("variants"))
        .where(F.col("variant_count") >= 2)
    )


def codes_with_several_names(pairs: DataFrame) -> DataFrame:
    """Non-null codes seen with two or more names, a null name counting as one."""
    return (
        pairs.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("name_count"),
            F.array_sort(F.collect_list(NAME)).alias("names"),
            F.max(F.col(NAME).isNull()).alias("has_null_name"),
        )
        .where(F.col("name_count") >= 2)
    )


def names_with_several_codes(pairs: DataFrame) -> DataFrame:
    """Non-null names carried by two or more non-null codes."""
    return (
        pairs.where(F.col(ID).isNotNull() & F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list(ID)).alias("ids"))
        .where(F.col("id_count") >= 2)
    )


def identity_groups(pairs: DataFrame) -> DataFrame:
    """Codes and names linked through shared labels, one row per (id, name) edge.

    Code nodes and name nodes are kept apart by a one-letter prefix; the
    component label is the least code of the component.
    """
    edges = pairs.where(F.col(ID).isNotNull() & F.col(NAME).isNotNull())
    # "c" sorts before "n", so the least node of a component is its least code.
    graph = edges.select(F.concat(F.lit("c"), ID).alias("src"), F.concat(F.lit("n"), NAME).alias("dst"))
    components = connected_components(graph)
    code_component = components.where(F.col("node").startswith("c")).select(
        F.substr(F.col("node"), F.lit(2)).alias(ID), F.substr(F.col("component"), F.lit(2)).alias("group_id")
    )
    sizes = code_component.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_ids"))
    return edges.join(code_component, ID).join(sizes, "group_id").select(ID, NAME, "group_id", "group_ids")


# -- (spark, data_dir) entry points --------------------------------------------------


def source_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source names differing only in case, accents or spacing."""
    return name_variants(code_name_pairs(*_trusted_pair(spark, data_dir)))


def id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source codes that appear with more than one name."""
    return codes_with_several_names(code_name_pairs(*_trusted_pair(spark, data_dir)))


def shared_name_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source names carried by more than one code."""
    return names_with_several_codes(code_name_pairs(*_trusted_pair(spark, data_dir)))


def source_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of source codes and names."""
    return identity_groups(code_name_pairs(*_trusted_pair(spark, data_dir)))


# -- DuckDB SQL stating what the identity reports return --------------------------------------

PAIRS_CTE = (
    pipeline_ctes()
    + """,
pairs AS (
    SELECT DISTINCT id_fonte_recurso, nome_fonte_recurso FROM (
        SELECT id_fonte_recurso, nome_fonte_recurso FROM trusted_despesas
        UNION ALL SELECT id_fonte_recurso, nome_fonte_recurso FROM trusted_receitas)
)"""
)

ID_NAME_CONFLICTS_SQL = f"""WITH {PAIRS_CTE}
SELECT id_fonte_recurso, count(*) AS name_count,
       list_sort(list(nome_fonte_recurso) FILTER (WHERE nome_fonte_recurso IS NOT NULL)) AS names,
       bool_or(nome_fonte_recurso IS NULL) AS has_null_name
FROM pairs WHERE id_fonte_recurso IS NOT NULL
GROUP BY id_fonte_recurso HAVING count(*) >= 2"""

SHARED_NAME_IDS_SQL = f"""WITH {PAIRS_CTE}
SELECT nome_fonte_recurso, count(*) AS id_count, list_sort(list(id_fonte_recurso)) AS ids
FROM pairs WHERE id_fonte_recurso IS NOT NULL AND nome_fonte_recurso IS NOT NULL
GROUP BY nome_fonte_recurso HAVING count(*) >= 2"""
