"""ledgerloom: Spark analyses of a public blockchain ledger.

Typed scans of the transaction, block, contract and scam-report tables;
the analyses as composable DataFrame functions (``ledgerloom.plans``); and
runnable jobs taking a tables folder (``ledgerloom.jobs``).
"""

__version__ = "0.1.0"
