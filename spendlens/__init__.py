"""spendlens: bank-transaction analytics as composable Spark DataFrame jobs.

Statements are read, cleaned, validated and merged into a ledger; the ledger
feeds per-user reports, anomaly rules, written insights and a TF-IDF text
categorizer.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans, prunes and parallelises it.
"""

__version__ = "0.1.0"
