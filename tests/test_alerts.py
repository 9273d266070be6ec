"""Alert parsing and ingest on small hand-made mailboxes.

All message bodies, account numbers and payment addresses here are made up
for the tests.
"""

import base64
import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlake.operators import ingest as I
from ledgerlake.plans import ingesting
from ledgerlake.sources.store import TableStore

BANK = "Acme Bank"
ZONE = "+05:30"
AS_OF = dt.datetime(2027, 1, 1)
RECEIVED_MS = str(int(dt.datetime(2026, 3, 10, 8, 0, tzinfo=dt.timezone.utc).timestamp() * 1000))

MAIL_DDL = (
    "id STRING, ledger_id BIGINT, sender STRING, internalDate STRING, "
    "payload STRUCT<mimeType: STRING, headers: ARRAY<STRUCT<name: STRING, value: STRING>>, "
    "body: STRUCT<data: STRING>, parts: ARRAY<STRUCT<mimeType: STRING, body: STRUCT<data: STRING>, "
    "parts: ARRAY<STRUCT<mimeType: STRING, body: STRUCT<data: STRING>>>>>>"
)

BODIES = {
    "m1": "Rs.85.50 has been debited from account **9001 to VPA shop.77@pay CORNER STORE on 10-03-26. "
          "Your UPI transaction reference number is 100000000001.",
    "m2": "Rs.1,20,000.00 is debited from your account ending 559001 towards VPA sofas@pay (Sofa House) on "
          "01-03-26. UPI transaction reference no.: 000000000002.",
    "m3": "Rs. 640.00 is successfully credited to your account **9001 by VPA payer-1@pay TEST PAYER on "
          "09-03-26. Your UPI transaction reference number is 100000000003.",
    "m4": "Rs.2500.00 has been successfully credited to your Acme Bank account ending in 9001. Details: "
          "a. Date: 10-03-26 b. Sender: TEST PAYER (VPA: payer@pay) c. UPI Reference No.: 100000000004",
    "m5": "Acme Bank NetBanking for payment of Rs. 4100.00 from A/c ****9001 to CITYPOWER LTD",
    "m6": "Rs.199.00 is debited from your Acme Bank Debit Card ending 7002 at FILM CLUB on 07 Mar, 2026 at 02:15:00.",
    "m7": "Your statement is ready.",
    "m8": "Rs.10.00 has been debited from account **9001 to VPA x@pay SHOP on 31-02-26. "
          "Your UPI transaction reference number is 100000000009.",
    "m9": "Rs.85 has been debited from account **9001 to VPA shop.77@pay CORNER STORE on 10-03-26. "
          "Your UPI transaction reference number is 100000000010.",
}


def b64(text):
    return base64.urlsafe_b64encode(text.encode("utf-8")).decode("ascii").rstrip("=")


def plain_payload(text, subject="Alert"):
    return ("text/plain", [("Subject", subject)], (b64(text),), None)


def mailbox(spark, extra=()):
    rows = [(mid, 1, "alerts@acme.example", RECEIVED_MS, plain_payload(body)) for mid, body in BODIES.items()]
    # The first body again under a new id; an empty message; an HTML-only copy of the card alert.
    rows.append(("m10", 1, " Alerts@ACME.example", RECEIVED_MS, plain_payload(BODIES["m1"])))
    rows.append(("m11", 1, "alerts@acme.example", "0", ("text/plain", [], ("",), None)))
    html = "<html><head><style>p{}</style></head><body><p>Rs.&nbsp;199.00 is debited from your Acme Bank Debit Card ending 7003 at FILM&amp;CO on 08 Mar, 2026 at 02:15:00.</p></body></html>"
    rows.append(("m12", 2, "alerts@acme.example", RECEIVED_MS,
                 ("multipart/alternative", [("subject", "x")], None,
                  [("text/plain", (b64("  \n "),), None), ("text/html", (b64(html),), None)])))
    rows.append(("m1", 1, "alerts@acme.example", RECEIVED_MS, plain_payload(BODIES["m1"])))
    rows.extend(extra)
    return spark.createDataFrame(rows, MAIL_DDL)


def test_six_templates(spark):
    msgs = I.compact_messages(mailbox(spark), AS_OF, BANK, ZONE)
    rows = {r.id: r for r in msgs.collect()}
    p = {k: r.parsed for k, r in rows.items()}
    utc = dt.datetime
    assert (p["m1"].format, p["m1"].type, p["m1"].amount, p["m1"].account_last4, p["m1"].vpa, p["m1"].merchant,
            p["m1"].upi_ref, p["m1"].date) == ("upi", "debit", Decimal("85.50"), "9001", "shop.77@pay", "CORNER STORE",
                                              "100000000001", utc(2026, 3, 10, 8, 0))
    assert (p["m2"].amount, p["m2"].account_last4, p["m2"].merchant, p["m2"].upi_ref, p["m2"].date) == (
        Decimal("120000.00"), "9001", "Sofa House", "000000000002", utc(2026, 2, 28, 18, 30))
    assert (p["m3"].type, p["m3"].amount, p["m3"].vpa, p["m3"].merchant, p["m3"].date) == (
        "credit", Decimal("640.00"), "payer-1@pay", "TEST PAYER", utc(2026, 3, 8, 18, 30))
    assert (p["m4"].type, p["m4"].vpa, p["m4"].merchant, p["m4"].upi_ref, p["m4"].date) == (
        "credit", "payer@pay", "TEST PAYER", "100000000004", utc(2026, 3, 10, 8, 0))
    assert (p["m5"].format, p["m5"].merchant, p["m5"].vpa, p["m5"].upi_ref, p["m5"].raw_entry) == (
        "netbanking", "CITYPOWER", None, None, "CITYPOWER")
    assert (p["m6"].format, p["m6"].card_last4, p["m6"].merchant, p["m6"].date) == (
        "debit_card", "7002", "FILM CLUB", utc(2026, 3, 6, 20, 45))
    assert p["m1"].raw_entry == "shop.77@pay CORNER STORE"
    assert p["m7"] is None and p["m9"] is None
    assert p["m8"].valid is False
    assert p["m12"].merchant == "FILM&CO" and p["m12"].card_last4 == "7003"
    assert rows["m11"].blank is True
    assert len(rows) == 12


def test_outcomes_and_rerun(spark):
    mail = mailbox(spark)
    empty_log = spark.createDataFrame([], "message_id STRING, ledger_id BIGINT, processed_at TIMESTAMP, status STRING, notes STRING")
    stored = spark.createDataFrame(
        [(1, 1, "old1", dt.datetime(2026, 3, 1), Decimal("4100.00"), "debit", "netbanking", "9001", None, None,
          "CITYPOWER", "CITYPOWER", None, dt.datetime(2026, 3, 2))],
        "id BIGINT, ledger_id BIGINT, message_id STRING, date TIMESTAMP, amount DECIMAL(12,2), type STRING, "
        "format STRING, account_last4 STRING, card_last4 STRING, vpa STRING, merchant STRING, raw_entry STRING, "
        "upi_ref STRING, created_at TIMESTAMP",
    )
    senders = ["alerts@acme.example"]
    res = {r.message_id: r for r in ingesting.outcomes_for(mail, empty_log, stored, senders, None, AS_OF, BANK, ZONE).collect()}
    assert (res["m1"].status, res["m10"].status, res["m10"].reason) == ("success", "skipped", "duplicate of m1")
    assert (res["m7"].status, res["m7"].reason, res["m7"].snippet) == ("failed", "unrecognised format", "Your statement is ready.")
    assert (res["m8"].reason, res["m9"].reason, res["m11"].reason) == ("unexpected error", "unrecognised format", "empty body")
    assert res["m11"].received_at == AS_OF
    assert res["m5"].status == "success"  # a different time than the stored row, so not a duplicate
    assert res["m12"].status == "success"
    report = {r.ledger_id: r for r in I.run_report(spark.createDataFrame(list(res.values()))).collect()}
    assert (report[1].processed, report[1].skipped, report[1].failed, report[1].status) == (6, 1, 4, "partial_failure")

    folder = tempfile.mkdtemp(prefix="mailbox-")
    mail.write.parquet(f"{folder}/mail_messages.parquet")
    empty_log.write.parquet(f"{folder}/mail_log.parquet")
    stored.write.parquet(f"{folder}/bank_txns.parquet")
    store = TableStore(spark, folder, tempfile.mkdtemp(prefix="store-"))
    first = ingesting.ingest_into(store, senders, None, AS_OF, BANK, ZONE)
    txns = store.read("bank_txns")
    assert txns.count() == 1 + first.where(F.col("status") == "success").count()
    assert txns.select("id").distinct().count() == txns.count()
    assert store.read("mail_log").count() == 12
    second = ingesting.ingest_into(store, senders, None, AS_OF, BANK, ZONE)
    assert store.read("bank_txns").count() == txns.count()
    assert store.read("mail_log").count() == 12
    assert {r.reason for r in second.collect()} == {"already processed"}


def test_rows_with_a_reference_are_no_duplicates_by_amount_and_time(spark):
    # Made-up alerts: "a" and "c" lack a reference; the stored row and "b" have one, and all other fields agree.
    at, price = dt.datetime(2026, 3, 1), Decimal("10.00")
    fields = "upi_ref string, amount decimal(12,2), date timestamp, format string, merchant string"
    row = lambda ref: (ref, price, at, "upi", "SHOP")
    new = spark.createDataFrame([(m, 1, at + dt.timedelta(minutes=i), *row(ref)) for i, (m, ref) in enumerate([("b", "222"), ("a", None), ("c", None), ("d", "222")])],
                                f"message_id string, ledger_id long, received_at timestamp, {fields}")
    stored = spark.createDataFrame([(1, "old", 1, *row("111"))], f"id long, message_id string, ledger_id long, {fields}")
    got = {r.message_id: (r.key_kind, r.duplicate_of) for r in I.dedupe(new, stored).collect()}
    assert got == {"b": ("upi_ref", None), "d": ("upi_ref", "b"), "a": ("composite", None), "c": ("composite", "a")}
