"""Documented code lists of the raw feeds.

These are the values the billing system documents for its coded columns; the
accepted-values check reports anything else, compared exactly (case and
spaces matter).
"""

from __future__ import annotations

# Partner segments.
PARTNER_TYPES = ["MVNO", "CARRIER", "ENTERPRISE"]
# Invoice life-cycle states.
INVOICE_STATUSES = ["OPEN", "PARTIALLY_PAID", "PAID", "DISPUTED", "CANCELLED"]
# Services rated in usage.
USAGE_SERVICES = ["VOICE", "SMS", "DATA", "ROAMING"]
# Services on invoice lines: the usage services plus fixed fees.
LINE_SERVICES = ["VOICE", "SMS", "DATA", "ROAMING", "FEE"]
# Invoice line charge categories.
CHARGE_CATEGORIES = ["USAGE", "RECURRING", "ONE_OFF", "DISCOUNT"]
# How a usage line was priced.
RATING_BASES = ["PEAK", "OFFPEAK", "DESTINATION_TIER", "BUNDLE"]
# Direction of carried traffic.
TRAFFIC_DIRECTIONS = ["OUTBOUND", "INBOUND"]
# How a payment arrived.
PAYMENT_METHODS = ["WIRE", "ACH", "DIRECT_DEBIT", "NETTING"]
# Switch-versus-billing reconciliation outcomes.
RECONCILIATION_STATUSES = ["MATCHED", "MISSING_FROM_SWITCH", "MISMATCH", "LATE_DATA"]
# Line validation outcomes.
VALIDATION_STATUSES = ["OK", "UNDER_BILLED", "OVER_BILLED", "NO_USAGE_MATCH"]
# Dispute states; RESOLVED and REJECTED are closed.
DISPUTE_STATUSES = ["OPEN", "UNDER_REVIEW", "RESOLVED", "REJECTED"]
CLOSED_DISPUTE_STATUSES = ["RESOLVED", "REJECTED"]
# Commitment bands, with the month-to-date unit range each covers.
TIER_BANDS = [
    ("TIER_3_UNDER_500K", 0, 500_000),
    ("TIER_2_500K_1M", 500_000, 1_000_000),
    ("TIER_1_1M_PLUS", 1_000_000, None),
]

# (table, column, accepted values) checked by the accepted-values check.
ACCEPTED_VALUES = [
    ("partners", "partner_type", PARTNER_TYPES),
    ("invoices", "status", INVOICE_STATUSES),
    ("invoice_lines", "service_type", LINE_SERVICES),
    ("invoice_lines", "charge_category", CHARGE_CATEGORIES),
    ("invoice_lines", "rating_basis", RATING_BASES),
    ("cdr_aggregates", "service_type", USAGE_SERVICES),
    ("cdr_aggregates", "traffic_direction", TRAFFIC_DIRECTIONS),
    ("payments", "payment_method", PAYMENT_METHODS),
]

# (child table, child column, parent table, parent column) foreign keys.
REFERENCES = [
    ("invoices", "partner_id", "partners", "partner_id"),
    ("payments", "partner_id", "partners", "partner_id"),
    ("disputes", "partner_id", "partners", "partner_id"),
    ("cdr_aggregates", "partner_id", "partners", "partner_id"),
    ("rate_cards", "partner_id", "partners", "partner_id"),
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("disputes", "invoice_id", "invoices", "invoice_id"),
]
