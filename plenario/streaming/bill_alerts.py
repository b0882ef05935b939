"""Alerts on bills: a stream that reports new bills and changes of where a bill stands.

Archive rows arrive in the order of their row numbers. Spark keeps each bill's current row in the query's checkpointed state, so
a batch costs only its own rows, and the file sink stores each alert once, also after a stop. Rows about older sessions than the
current one change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plenario.config import MISSING_TEXT, STATUS_UNKNOWN
from plenario.operators.bills import named_bills
from plenario.operators.cleaning import clean_mentions

ALERT = "row_id long, bill_id string, session_date date, from_status string, to_status string"


def _alerts(key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one bill's new rows, taken by row number after the bill's current row."""
    day, status = state.get if state.exists else (None, None)
    found = []
    for row in pd.concat(chunks).sort_values("row_id").itertuples():
        if day is not None and row.session_date < day:
            continue
        if row.status != status:
            found.append((row.row_id, key[0], row.session_date, status, row.status))
        day, status = row.session_date, row.status
    state.update((day, status))
    yield pd.DataFrame(found, columns=["row_id", "bill_id", "session_date", "from_status", "to_status"])


def status_alerts(stream: DataFrame) -> DataFrame:
    """One row per archive row that brings in a new bill or changes a bill's status."""
    rows = named_bills(clean_mentions(stream)).where(~F.col("status").isin(STATUS_UNKNOWN, MISSING_TEXT))
    return rows.select("bill_id", "row_id", "session_date", "status").groupBy("bill_id").applyInPandasWithState(
        _alerts, ALERT, "session_date date, status string", "append", GroupStateTimeout.NoTimeout)


def run_status_alerts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start appending the alerts of ``stream`` to the Parquet folder ``table``."""
    writer = status_alerts(stream).writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table)
