"""Declared schemas of the support-operations tables and state tables.

Reading with a declared schema skips inference and makes a drifted feed fail
loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS, I = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.IntegerType()
MONEY = T.DecimalType(18, 2)
CHAT_TS = T.DecimalType(16, 6)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


TICKET_VERSIONS = _struct(
    ("ticket_id", S), ("num", L), ("email", S), ("subject", S), ("status", S), ("level", S),
    ("tags", T.ArrayType(S)), ("team_id", S), ("chat_link", S), ("assigned_agent_id", S),
    ("live_production", B), ("weekly_visitors", L), ("is_mobile", B),
    ("created_at", TS), ("source_timestamp", TS),
)

TICKET_EVENTS = _struct(
    ("event_id", L), ("ticket_id", S), ("action", S), ("old_value", S), ("new_value", S),
    ("actor_email", S), ("created_at", TS),
)

TICKET_MESSAGES = _struct(
    ("message_id", L), ("ticket_id", S), ("ts", TS), ("type", S), ("author", S), ("direction", S),
    ("body", S), ("metadata", _struct(("origin", S))),
)

ACCOUNTS = _struct(
    ("user_id", L), ("email", S), ("region", S), ("country", S), ("ltv_usd", MONEY), ("genuine", B),
    ("custom_fields", _struct(("user_revenue", S), ("current_subscription", S), ("subscription_gateway", S))),
)

SIGNUPS = _struct(("email", S), ("country", S), ("region", S), ("city", S), ("created_at", TS))

ANALYSES = _struct(("analysis_id", L), ("email", S), ("ticket_id", S), ("created_at", TS), ("payload", S))

AGENTS = _struct(
    ("agent_id", S), ("first_name", S), ("last_name", S), ("email", S), ("chat_user_id", S),
    ("team_id", S), ("team_name", S),
)

BUCKET_MEMBERS = _struct(("bucket_id", S), ("bucket_label", S), ("ticket_id", S))

# Vendor sheet fields in sheet order; every cell is a string.
VENDOR_FORM_FIELDS = [
    "submitted_at", "form_email", "account_email", "vendor", "vendor_nature", "tax_id", "cadence", "status",
    "contact_name", "contact_phone", "address", "city", "state", "pincode", "bank_name", "account_number",
    "ifsc", "pan", "signatory_name", "signatory_title", "registration_type",
    "doc_tax_certificate", "doc_cancelled_cheque", "doc_pan_card", "doc_agreement", "doc_other",
]
VENDOR_FORMS = _struct(*[(f, S) for f in VENDOR_FORM_FIELDS])

PAYMENTS = _struct(
    ("payment_id", L), ("user_id", L), ("created_at", TS), ("amount", MONEY), ("currency", S), ("provider", S),
    ("reference_type", S), ("reference_id", S), ("direction", S), ("status", S),
)

_QA = T.ArrayType(_struct(("question", S), ("answer", S)))
BOOKINGS = _struct(
    ("uri", S), ("event_type", S), ("status", S), ("created_at", TS), ("start_time", TS), ("end_time", TS),
    ("location", _struct(("join_url", S))),
    ("event_memberships", T.ArrayType(_struct(("user_email", S), ("user_name", S)))),
    ("invitees", T.ArrayType(_struct(("name", S), ("email", S), ("questions_and_answers", _QA)))),
)

CHAT_MESSAGES = _struct(
    ("channel", S), ("ts", CHAT_TS), ("thread_ts", CHAT_TS), ("text", S), ("bot_id", S), ("subtype", S),
    ("reply_count", I), ("latest_reply", CHAT_TS),
)

SEND_RECEIPTS = _struct(
    ("receipt_id", L), ("message_key", S), ("channel", S), ("thread_day", T.DateType()), ("thread_ts", CHAT_TS),
    ("attempted_at", TS), ("ok", B), ("error", S),
)

TRACKED_CUSTOMERS = _struct(
    ("tracker_id", L), ("email", S), ("channel", S), ("thread_ts", CHAT_TS), ("known_tickets", S),
    ("registered_at", TS), ("expires_at", TS), ("last_checked_at", TS), ("active", B),
)

VENDOR_ARCHIVE = _struct(
    ("archive_id", L), ("submitted_at", S), ("account_email", S), ("vendor", S), ("cadence", S), ("status", S),
)

SERVICE_PAGES = _struct(("page_id", L), ("fetch_id", L), ("email", S), ("page_no", L), ("fetched_at", TS), ("body", S))

TABLES = {
    "ticket_versions": TICKET_VERSIONS,
    "ticket_events": TICKET_EVENTS,
    "ticket_messages": TICKET_MESSAGES,
    "accounts": ACCOUNTS,
    "signups": SIGNUPS,
    "analyses": ANALYSES,
    "agents": AGENTS,
    "bucket_members": BUCKET_MEMBERS,
    "vendor_forms": VENDOR_FORMS,
    "payments": PAYMENTS,
    "bookings": BOOKINGS,
    "chat_messages": CHAT_MESSAGES,
    "send_receipts": SEND_RECEIPTS,
    "tracked_customers": TRACKED_CUSTOMERS,
    "vendor_archive": VENDOR_ARCHIVE,
    "service_pages": SERVICE_PAGES,
}

# State tables written by the alerting and tracking jobs.
SOS_LEDGER = _struct(("ticket_id", S), ("num", L), ("level", S), ("status", S), ("pinged_at", TS))
HYGIENE_LEDGER = _struct(("ticket_id", S), ("num", L), ("escalator_email", S), ("missing", S), ("pinged_at", TS))
THREADS = _struct(("day", T.DateType()), ("channel", S), ("thread_key", S), ("created_at", TS))
SUBMISSION_LEDGER = _struct(("row_key", S), ("ts_raw", S), ("vendor", S), ("pinged_at", TS))
STATEMENT_LEDGER = _struct(("email", S), ("period", S), ("vendor", S), ("n_payments", L), ("pinged_at", TS))
COOLDOWN = _struct(("email", S), ("last_alert", TS))
CURSORS = _struct(("channel", S), ("last_ts", CHAT_TS))
DELIVERED_BOOKINGS = _struct(("uri", S), ("start_time", TS), ("kind", S))
REVIEWED = _struct(("ticket_id", S))
RECEIPTS = _struct(("message_key", S), ("ok", B))
OUTBOX = _struct(("message_key", S), ("channel", S), ("thread_key", S), ("seq", I), ("text", S))
TRACKER = _struct(
    ("email", S), ("channel_id", S), ("thread_ts", CHAT_TS), ("active", B),
    ("registered_at", TS), ("expires_at", TS), ("last_checked_at", TS),
)
BASELINE = _struct(("email", S), ("ticket_id", S), ("status_norm", S))
