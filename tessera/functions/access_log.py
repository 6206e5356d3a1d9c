"""Access-log line parsing with independent extractions.

Line shape (status in brackets, time without zone):
``ADDR - - [dd/Mon/yyyy:HH:mm:ss] "METHOD PATH HTTP/1.1" [STATUS] BYTES "REFERRER" "AGENT"``

Each field is found on its own, so a missing field is null and never shifts the
others. All expressions are built-in regex and string functions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_COLUMNS = (
    "remote_addr",
    "timelocal",
    "request_type",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
)

_TIME = r"\[(\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2})\]"
_SECOND_BRACKET = r"^[^\[]*\[[^\]]*\][^\[]*\[([^\]]*)\]"
_AFTER_SECOND_BRACKET = r"^[^\[]*\[[^\]]*\][^\[]*\[[^\]]*\](.*)$"


def _extract_or_null(line: Column, pattern: str, group: int = 1) -> Column:
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, group))


def access_log_fields(line: Column) -> dict[str, Column]:
    """Column expressions for every log field; ``status_text`` keeps the raw status."""
    time_text = _extract_or_null(line, _TIME)
    ts = F.try_to_timestamp(time_text, F.lit("d/MMM/yyyy:HH:mm:ss"))
    status_text = _extract_or_null(line, _SECOND_BRACKET)
    tail = _extract_or_null(line, _AFTER_SECOND_BRACKET)
    quoted = F.regexp_extract_all(tail, F.lit(r'"([^"]*)"'), 1)
    referer = F.get(quoted, 0)
    agent = F.get(quoted, 1)
    return {
        "remote_addr": F.when(F.instr(line, " ") > 0, F.substring_index(line, " ", 1)),
        "timelocal": F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        "request_type": _extract_or_null(line, r'"([^"]*)"'),
        "status_text": status_text,
        "status": F.trim(status_text).try_cast("bigint"),
        "body_bytes_sent": F.trim(F.regexp_substr(tail, F.lit(r"^\s*\d+"))),
        "http_referer": F.regexp_substr(referer, F.lit(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]*")),
        "http_user_agent": F.substring_index(agent, "/", 1),
    }
