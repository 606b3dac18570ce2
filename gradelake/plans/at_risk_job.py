"""Batch job that appends at-risk students to the support log."""

from __future__ import annotations

import logging
from datetime import datetime

from gradelake.functions.columns import timestamp_ntz_literal
from gradelake.operators.support_log import build_log_entries
from gradelake.schema import AT_RISK_LOG, FACTS
from gradelake.sources.stored_rows import StoredRows
from gradelake.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


def log_at_risk_students(warehouse: Warehouse, run_time: datetime | None = None) -> int:
    """Append one log entry per at-risk fact and return the number of entries written.

    The job is scheduled independently of the load. It is not idempotent: each run appends a
    snapshot, so running it twice on the same facts logs every at-risk student twice. Ids continue
    from the highest existing id and are derived from each fact's position in the files, so they
    have gaps and each entry is written only once.
    """
    log_date = timestamp_ntz_literal(run_time or datetime.now())

    def append_entries(txn: Transaction) -> int:
        if not txn.has_files(FACTS):
            return 0
        facts = StoredRows(txn.read(FACTS))
        entries = facts.transform(lambda rows: build_log_entries(rows, log_date))
        keyed_entries = entries.numbered(
            AT_RISK_LOG.primary_key, txn.highest_id(AT_RISK_LOG) + 1
        )
        return txn.append(AT_RISK_LOG, keyed_entries)["rows"]

    logged_count = warehouse.change("log at-risk students", append_entries)
    logger.info("Logged %d at-risk students", logged_count)
    return logged_count
