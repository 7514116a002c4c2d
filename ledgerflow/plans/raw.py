"""Raw layer: scanned export lines without footers or the headerless column.

The raw layer keeps every cell exactly as scanned (nulls, case, spaces and
U+FFFD) and stamps each row with one load time per run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerflow.operators.lines import KEY, positioned_raw_lines, raw_lines_where
from ledgerflow.sources.layers import LayerStore
from ledgerflow.sources.tables import EXPENSES, REVENUES, LedgerSpec, read_lines

log = logging.getLogger(__name__)

UTC = dt.timezone.utc
# Load time used when a run is given none: just after the last upload of the budget year.
DEFAULT_LOAD_TS = dt.datetime(2023, 7, 1, tzinfo=UTC)

RAW_LAYER = "raw"
AUDIT_LAYER = "audit"


def timestamp_literal(ts: dt.datetime):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return F.lit(ts).cast("timestamp")


def raw_rows(
    lines: DataFrame, spec: LedgerSpec, load_ts: dt.datetime, keep_position: bool = False, files: DataFrame | None = None
) -> DataFrame:
    """Raw rows of a ledger: one per distinct line, each file's last line dropped.

    ``files`` are the :func:`counted_files` of the lines, if the caller has them already.
    """
    cols = (KEY if keep_position else []) + spec.raw_columns
    return positioned_raw_lines(lines, files).select(*cols, timestamp_literal(load_ts).alias("dt_insert"))


def stray_table(spec: LedgerSpec) -> str:
    """Name of the audit table listing a ledger's :func:`stray_cells`."""
    return f"{spec.ledger}_stray_cells"


def stray_cells(lines: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Kept lines whose headerless extra column holds more than white space.

    An empty result means the raw load can drop the column safely.
    """
    if not spec.extra:
        return lines.sparkSession.createDataFrame([], "file_id bigint, line_no bigint")
    extra = spec.extra[0]
    stray = F.col(extra).isNotNull() & ~F.col(extra).rlike(r"(?U)^\s*$")
    return raw_lines_where(lines, stray).select(*KEY, extra)


def stored_raw_schema(spec: LedgerSpec) -> StructType:
    """Columns of a ledger's stored raw table: each line's position, its cells and its load time."""
    return StructType(
        [StructField(c, LongType()) for c in KEY]
        + [StructField(c, StringType()) for c in spec.raw_columns]
        + [StructField("dt_insert", TimestampType())]
    )


def read_raw(store: LayerStore, spec: LedgerSpec) -> DataFrame:
    """The stored raw table of a ledger, appended lines included; empty before the first load."""
    return store.read(RAW_LAYER, spec.ledger, stored_raw_schema(spec))


def load_raw(store: LayerStore, lines: DataFrame, spec: LedgerSpec, load_ts: dt.datetime) -> DataFrame:
    """Replace the raw table of a ledger and return the stored rows, with positions.

    Lines with stray text in the dropped column are written to an audit table
    first, so nothing is discarded unseen.
    """
    if spec.extra:
        stray = store.overwrite(stray_cells(lines, spec), AUDIT_LAYER, stray_table(spec))
        found = stray.count()
        if found:
            log.warning("%d %s lines hold text in the dropped column; see audit table %s", found, spec.ledger, stray_table(spec))
    store.write_snapshot(raw_rows(lines, spec, load_ts, keep_position=True), RAW_LAYER, spec.ledger)
    return read_raw(store, spec)


# -- (spark, data_dir) entry points --------------------------------------------------


def raw_load_expenses(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Write the raw expenses table from the landed expense lines and return it."""
    store = LayerStore.for_dataset(spark, data_dir)
    return load_raw(store, read_lines(spark, data_dir, EXPENSES), EXPENSES, load_ts).drop(*KEY)


def raw_load_revenues(spark: SparkSession, data_dir: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Write the raw revenues table from the landed revenue lines and return it."""
    store = LayerStore.for_dataset(spark, data_dir)
    return load_raw(store, read_lines(spark, data_dir, REVENUES), REVENUES, load_ts).drop(*KEY)


def blank_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose headerless fourth expense column is not empty."""
    return stray_cells(read_lines(spark, data_dir, EXPENSES), EXPENSES)


# -- DuckDB SQL stating what the raw loads return, over views named as the landing tables --

LOAD_TS_SQL = "TIMESTAMPTZ '2023-07-01 00:00:00+00'"
# Unicode white space as an RE2 character class (RE2 has no Unicode \\s).
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def raw_ctes(spec: LedgerSpec) -> str:
    """CTEs ``lines_<ledger>`` (distinct lines), ``last_<ledger>`` and ``raw_<ledger>`` (positioned raw rows)."""
    s = spec.ledger
    return f"""
lines_{s} AS (SELECT DISTINCT * FROM {spec.lines_table}),
last_{s} AS (SELECT file_id, max(line_no) AS line_no FROM {spec.lines_table} GROUP BY file_id),
raw_{s} AS (
    SELECT l.* FROM lines_{s} l
    WHERE NOT EXISTS (SELECT 1 FROM last_{s} f WHERE f.file_id = l.file_id AND f.line_no = l.line_no)
)"""


def _raw_load_sql(spec: LedgerSpec) -> str:
    cols = ", ".join(spec.raw_columns)
    return f"WITH {raw_ctes(spec)}\nSELECT {cols}, {LOAD_TS_SQL} AS dt_insert FROM raw_{spec.ledger}"


RAW_LOAD_EXPENSES_SQL = _raw_load_sql(EXPENSES)
RAW_LOAD_REVENUES_SQL = _raw_load_sql(REVENUES)

BLANK_COLUMN_CHECK_SQL = f"""WITH {raw_ctes(EXPENSES)}
SELECT file_id, line_no, unnamed_3 FROM raw_despesas
WHERE unnamed_3 IS NOT NULL AND NOT regexp_full_match(unnamed_3, '{WHITE_SPACE_CLASS}*')"""
