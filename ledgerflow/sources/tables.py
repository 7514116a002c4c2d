"""Ledger specifications and readers for the landing tables.

Both ledgers share one shape; a :class:`LedgerSpec` carries the Portuguese
column names of each so that every job is written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LedgerSpec:
    ledger: str  # value of the ``ledger`` column: despesas or receitas
    lines_table: str  # landing table of scanned export rows
    description: str  # description column
    amount: str  # amount column, text in the landing and raw layers
    extra: tuple[str, ...]  # landing columns the raw layer drops
    csv_header: tuple[str, ...]  # header of the CSV export
    total: str  # name of a summed amount
    mean: str  # name of a mean amount

    @property
    def text_columns(self) -> list[str]:
        """The scanned text cells of a line, in export order."""
        return ["fonte_recursos", self.description, self.amount, *self.extra]

    @property
    def raw_columns(self) -> list[str]:
        return ["fonte_recursos", self.description, self.amount]

    @property
    def trusted_columns(self) -> list[str]:
        return ["id_fonte_recurso", "nome_fonte_recurso", self.description, self.amount, "dt_insert"]


EXPENSES = LedgerSpec(
    ledger="despesas",
    lines_table="expense_lines",
    description="despesa",
    amount="liquidado",
    extra=("unnamed_3",),
    csv_header=("Fonte de Recursos", "Despesa", "Liquidado", ""),
    total="total_liquidado",
    mean="media_liquidacao",
)

REVENUES = LedgerSpec(
    ledger="receitas",
    lines_table="revenue_lines",
    description="receita",
    amount="arrecadado",
    extra=(),
    csv_header=("Fonte de Recursos", "Receita", "Arrecadado"),
    total="total_arrecadado",
    mean="media_arrecadacao",
)

LEDGERS = (EXPENSES, REVENUES)

EXPORT_FILES = "export_files"
RATE_RESPONSES = "rate_responses"
CSV_FILES = "csv_files"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str, spec: LedgerSpec) -> DataFrame:
    return read_table(spark, data_dir, spec.lines_table)
