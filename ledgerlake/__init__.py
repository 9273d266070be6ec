"""ledgerlake: household-ledger analytics on Spark.

Bank alert mail becomes deduplicated transactions; transactions are
categorized by merchant memory, keyword rules and an MLlib classifier
chain; reviewers' decisions are merged in bulk; annual costs are spread
and recurring entries generated; shared expenses are balanced between two
parties; and spending is reported by month and fiscal year.  Every table
carries ``ledger_id`` so one job serves many households at once.
"""

__version__ = "0.1.0"
