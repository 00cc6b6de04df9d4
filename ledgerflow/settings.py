"""Default parameters shared by the operators.

Every value here is also a keyword argument of the functions that use it.
"""

from __future__ import annotations

from decimal import Decimal

# Amounts at or above this value (inclusive) are flagged as large transactions.
LARGE_TRANSACTION_THRESHOLD = Decimal("50000.00")

# Placeholders for missing merchant and category names.
UNKNOWN_MERCHANT = "Unknown Merchant"
UNCATEGORIZED = "Uncategorized"

# The only status that survives cleaning.
COMPLETED_STATUS = "completed"

# Number of merchants kept by the merchant report.
TOP_MERCHANTS = 10

# CSV field values read as missing, matched exactly after unquoting.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Maximum text widths of the warehouse fact table, in characters.
WAREHOUSE_WIDTHS = {
    "transaction_id": 20,
    "merchant": 100,
    "category": 50,
    "currency": 5,
    "status": 20,
    "account_id": 20,
}
