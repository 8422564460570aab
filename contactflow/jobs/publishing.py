"""Jobs that read the inputs and write or publish the list.

Jobs that write need a folder; they take a fresh one under the session's
checkpoint folder (spark.checkpoint.dir), which a cluster shares between
driver and executors, unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.jobs.contacts import CONTACT_LIST_SQL, EXPORT_FRAME_SQL, export_frame
from contactflow.plans.contacts import listed_members
from contactflow.plans.refresh import refresh_snapshot as refresh_plan
from contactflow.plans.refresh import result_summary as summary_plan
from contactflow.plans.refresh import summary_frame
from contactflow.rules import DEFAULT_AS_OF, DEFAULT_RULES
from contactflow.schemas import CONTACT_LIST_COLUMNS
from contactflow.sources.snapshot import current_snapshot, read_snapshot
from contactflow.sources.storage import fresh_folder
from contactflow.sources.tables import load_tables, table_row_counts
from contactflow.sources.text_table import read_text_table, write_text_table


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored row count of each of the eight input tables, read with declared schemas."""
    return table_row_counts(load_tables(spark, tables_dir))


TABLE_SCAN_SQL = """
SELECT 'holders' AS table_name, count(*) AS row_count FROM holders
UNION ALL SELECT 'dependents', count(*) FROM dependents
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'statuses', count(*) FROM statuses
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'plans', count(*) FROM plans
UNION ALL SELECT 'interactions', count(*) FROM interactions
UNION ALL SELECT 'subjects', count(*) FROM subjects
"""


def text_table_write(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     folder: str | None = None) -> DataFrame:
    """Write the published text form to a fresh folder and read it back."""
    folder = folder or fresh_folder(spark, "text-table")
    write_text_table(export_frame(spark, tables_dir, as_of), folder)
    return read_text_table(spark, folder)


TEXT_TABLE_WRITE_SQL = EXPORT_FRAME_SQL


def refresh_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     target: str | None = None) -> DataFrame:
    """Build, format and publish the list to target; one summary row."""
    target = target or fresh_folder(spark, "snapshot")
    result = refresh_plan(load_tables(spark, tables_dir), target, DEFAULT_RULES, as_of)
    return summary_frame(spark, result)


def scheduled_refresh(spark: SparkSession, tables_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """Publish the list as of today, or of a given date, and read back what is published.

    For schedulers, which start the same command every day. A run without rows
    reads back the earlier snapshot; if there is none, it returns no rows.
    """
    target = target or fresh_folder(spark, "scheduled")
    refresh_plan(load_tables(spark, tables_dir), target, DEFAULT_RULES, as_of)
    if current_snapshot(spark, target) is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in CONTACT_LIST_COLUMNS))
    return read_snapshot(spark, target)


def result_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row count and column names of the published text form."""
    listed = listed_members(load_tables(spark, tables_dir, ["holders", "dependents"]), DEFAULT_RULES, as_of)
    return summary_plan(listed, CONTACT_LIST_COLUMNS)


RESULT_SUMMARY_SQL = f"""
SELECT count(*) AS row_count,
       ['TIPO', 'ID', 'DATA_INICIO_PLANO', 'DATA_NASCIMENTO', 'IDADE', 'FAIXA_ETARIA', 'NOME',
        'GENERO', 'TELEFONE', 'CPF', 'EMAIL', 'CEP', 'BAIRRO', 'CIDADE', 'STATUS',
        'FORMA_PAGAMENTO', 'PLANO', 'TEMPO_DE_CASA', 'DESCONTO_VALOR', 'TIPO_CONTRATO', 'USO']
       AS column_names
FROM ({CONTACT_LIST_SQL})
"""
