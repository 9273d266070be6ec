"""Jobs that post rows, stopped between their writes and run again with a later clock; and file imports."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import imports
from ledgerlake.operators.categorize import RuleSet
from ledgerlake.plans import defaults, editing, scheduling
from ledgerlake.sources.store import TableStore


class Stopped(Exception):
    pass


def stopping_at(store, table, method):
    """Make the store's next write to one table fail, as a lost job would."""
    write = getattr(store, method)

    def stop(name, rows):
        if name == table:
            setattr(store, method, write)
            raise Stopped
        return write(name, rows)

    setattr(store, method, stop)


@pytest.mark.parametrize("at", [("ledger_entries", "append"), ("split_entries", "append"), ("last", "replace")])
@pytest.mark.parametrize("job", ["recurring", "batches"])
def test_a_stopped_job_posts_everything_once(spark, tiny_dir, tmp_path, job, at):
    day = defaults.AS_OF.date()
    if job == "recurring":
        run = lambda store, later: scheduling.generate_into(store, day)
        last = "recurring_defs"
    else:
        run = lambda store, later: editing.complete_into(store, defaults.AS_OF + dt.timedelta(hours=later), defaults.BANK_ZONE, defaults.SHARED_SCOPE_DATE)
        last = "review_batches"
    whole, broken = (TableStore(spark, tiny_dir, str(tmp_path / name)) for name in ("whole", "broken"))
    run(whole, 0)
    stopping_at(broken, last if at[0] == "last" else at[0], at[1])
    with pytest.raises(Stopped):
        run(broken, 0)
    run(broken, 5)
    run(broken, 9)
    for table in ("ledger_entries", "split_entries", last):
        rows = [sorted(map(str, s.read(table).drop("created_at", "completed_at").collect())) for s in (whole, broken)]
        assert rows[0] == rows[1]
    assert whole.read("ledger_entries").count() > spark.read.parquet(f"{tiny_dir}/ledger_entries.parquet").count()


def test_no_imported_row_is_lost(spark):
    """Sheets made up for the test: odd amounts and short rows each keep their row, and every bad file is listed."""
    cells = [["date", "entry"], ["1/2/25", "a", "e", "c", "t", "NaN"], ["1/2/25", "a", "e", "c", "t", "1e15"], ["1/2/25", "a", "e", "c", "t", "1,000.5"], [""]]
    rows = [("in/expenses_1.xlsx", "Sheet1", i + 1, 1, c) for i, c in enumerate(cells)]
    rows += [("in/statement_a.csv", None, 1, 1, ["Date", "entry_raw", "amount"]), ("in/statement_a.csv", None, 2, 1, ["1/2/25", "x", "5"])]
    rows += [("in/statement_b.csv", None, 1, 1, ["foo"]), ("in/statement_c.csv", None, 1, 1, [" DATE", "Description", "Amount", "final_type"]),
             ("in/statement_c.csv", None, 2, 1, ["1/2/25", "tea", "5", "z"]), ("in/statement_c.csv", None, 3, 1, ["", "tea", "5,0"])]
    sheets = spark.createDataFrame(rows, "file_name string, sheet string, row_no int, ledger_id long, cells array<string>")
    got = {r.row_no: (r.outcome, r.flagged) for r in imports.import_legacy_history(sheets).collect()}
    assert got == {2: ("bad_amount", False), 3: ("bad_amount", False), 4: ("inserted", False), 5: ("missing", True)}
    report = {r.file_name[-5]: (r.rejected, r.missing, r.rows, r.bad_dates, r.bad_amounts) for r in imports.statement_report(sheets).collect()}
    assert report == {"a": (True, ["entry_raw"], 1, None, None), "b": (True, ["date", "entry_raw", "amount"], 0, None, None), "c": (False, [], 2, 1, 1)}
    assert [(r.entry_raw, r.final_type) for r in imports.read_statements(sheets).where(F.col("row_no") == 2).collect()] == [("tea", None)]
