"""The default credit policy: dates, thresholds and rates that analyses use unless overridden."""

from datetime import date

# Contract types. Only financed contracts are billed in the ledger.
CASH = "CASH"
FINANCED = "FINANCED"

# Reporting dates: the last closed day of the book, and the last day shown in the collection trend.
AS_OF = date(2025, 7, 31)
COLLECTIONS_THROUGH = date(2025, 12, 31)

# Delinquency: a missed month counts as 30 days overdue. Buckets are for 0, 1, 2, 3 and 4 or more
# consecutive missed months, and a contract more than 120 days overdue is written off.
DAYS_PER_MONTH = 30
PAR_BUCKETS = ("Current", "PAR30", "PAR60", "PAR90", "PAR120")
WRITE_OFF_DAYS = 120
WRITE_OFF_STREAK = WRITE_OFF_DAYS // DAYS_PER_MONTH + 1

# Contracts registered after this day of the month get an extra month before the first-payment default check.
FPD_CUTOFF_DAY = 5

# Valuation: first projected month, number of projected months and annual discount rate.
PROJECTION_START = date(2025, 8, 1)
PROJECTION_MONTHS = 12
DISCOUNT_RATE = 0.15

# The company under review and the peer it is benchmarked against.
TARGET_COMPANY = "Lumavela"
PEER_COMPANY = "Korrindo"

# Default grouping columns for reports.
BY_COMPANY = ("company",)
BY_FAMILY = ("company", "product_family")
BY_PRODUCT = ("company", "product_family", "baseunit_productname")
