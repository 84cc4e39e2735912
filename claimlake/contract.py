"""The claim data contract: field names, value domains and reason strings.

Everything here is plain configuration. Rules elsewhere turn it into Spark
``Column`` expressions, so changing a domain never needs a UDF.
"""

from __future__ import annotations

# The eleven required fields of a claim event, in the order the typed schema lists them.
CLAIM_FIELDS = (
    "claim_id",
    "policy_id",
    "vehicle_id",
    "event_time",
    "accident_date",
    "claim_type",
    "status",
    "claim_amount",
    "paid_amount",
    "city",
    "source_system",
)

# The nine fields that stay text after typing.
TEXT_FIELDS = tuple(f for f in CLAIM_FIELDS if f not in ("claim_amount", "paid_amount"))

# Allowed claim types and statuses; comparison is exact and case-sensitive.
CLAIM_TYPES = ("COLLISION", "THEFT", "FIRE", "GLASS", "NATURAL_DISASTER")
STATUSES = ("OPEN", "UNDER_REVIEW", "APPROVED", "REJECTED", "PAID")

# Contract reasons, in the order validation emits them.
INVALID_JSON = "invalid_json"
MISSING_REQUIRED = "missing_required:"
INVALID_CLAIM_TYPE = "invalid_claim_type"
INVALID_STATUS = "invalid_status"
INVALID_AMOUNT = "invalid_amount"
NEGATIVE_AMOUNT = "negative_amount"
PAID_EXCEEDS_CLAIM = "paid_exceeds_claim"
INVALID_DATE = "invalid_date"
ACCIDENT_AFTER_EVENT = "accident_after_event"
DUPLICATE_CLAIM_ID = "duplicate_claim_id"

# Curation (triage) reasons, in priority order: the first that holds wins.
MISSING_CLAIM_ID = "missing_claim_id"
NEGATIVE_CLAIM_AMOUNT = "negative_claim_amount"
NEGATIVE_PAID_AMOUNT = "negative_paid_amount"

# Dispositions given by first-valid deduplication.
ACCEPTED = "accepted"
INVALID = "invalid"
DUPLICATE = "duplicate"

# Columns that define the order in which landed lines arrived.
ARRIVAL_ORDER = ("received_at", "feed_file", "line_number")

# Default country of a location and warehouse namespace.
DEFAULT_COUNTRY = "TR"
WAREHOUSE_NAMESPACE = "insurance_dw"
