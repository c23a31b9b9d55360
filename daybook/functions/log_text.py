"""Formatting and parsing of the ``extra`` text of run log events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run event types, plus the status of a run that has no closing event.
START = "START"
END = "END"
ERROR = "ERROR"
OPEN = "OPEN"

# Process names of the mart jobs in the log.
TURNOVER_PROCESS = "fill_account_turnover_f"
BALANCE_PROCESS = "fill_account_balance_f"
SEED_PROCESS = "seed_balance_{:%Y_%m_%d}"

# Event text templates: the run's subject, followed by its START id and outcome.
DATE_TEXT = "on_date="
SEED_TEXT = "init from ds.ft_balance_f"
END_TEXT = "parent_log_id=%s; duration_sec=%s"
ERROR_TEXT = "parent_log_id=%s; sqlerrm=%s"


def duration_sql(
    started_at: str = "started_at", finished_at: str = "finished_at"
) -> str:
    """Build SQL for the seconds between two wall-clock times, rounded half away from zero to three decimals."""
    return f"CAST(round(CAST({finished_at} - {started_at} AS decimal(21,6)), 3) AS decimal(18,3))"


def format_template_sql(template: str, *values: str) -> str:
    """Build SQL that formats the template with the values cast to strings; nulls become empty strings."""
    format_args = ", ".join(f"coalesce(string({value}), '')" for value in values)
    return f"format_string('{template}', {format_args})"


def extract_subject(extra: str = "extra") -> Column:
    """Extract the START text that a closing event can repeat: everything before any parent id or error message."""
    return F.nullif(
        F.regexp_replace(extra, "(?s)[; ]*(parent_log_id|sqlerrm)=.*", ""), F.lit("")
    )


def extract_processing_date(extra: str = "extra") -> Column:
    """Extract the processing date from the start of the text, or null if there is none."""
    date_str = F.regexp_extract(
        extra, rf"\A{DATE_TEXT}((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})", 1
    )
    return date_str.try_cast("date")


def extract_parent_log_id(extra: str = "extra") -> Column:
    """Extract the digits after the first ``parent_log_id=``, or null. Later matches may be error message text."""
    return F.nullif(F.regexp_extract(extra, "parent_log_id=([0-9]*)", 1), F.lit(""))


def extract_error_message(extra: str = "extra") -> Column:
    """Extract everything after the first ``sqlerrm=``, or null if there is no message."""
    return F.nullif(F.regexp_extract(extra, "(?s)sqlerrm=(.*)", 1), F.lit(""))
