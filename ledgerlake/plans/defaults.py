"""The default run configuration of the table jobs.

Every job takes its clock (``as_of``), windows and report periods as
parameters; these are the values used when a job is called with only a
session and a table folder.  Override any of them per call.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)
INGEST_START = dt.datetime(2026, 12, 20, 0, 0, 0)
SCAN_START = dt.datetime(2026, 12, 1, 0, 0, 0)
REPORT_PERIOD = "Nov-2026"
COMPARE_PERIOD = "Oct-2026"
HISTORY_PAGE = 2
HISTORY_PAGE_SIZE = 25
FISCAL_YEAR = 2026
SHARED_SCOPE_DATE = dt.date(2026, 4, 1)
TRAIN_CUTOFF = dt.date(2026, 10, 1)
BANK_NAME = "Kestrel Bank"
ALERT_SENDERS = ("alerts@kestrelbank.example", "instaalerts@kestrelbank.example")
BANK_ZONE = "+05:30"
