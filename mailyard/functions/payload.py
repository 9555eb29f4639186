"""Payload expressions.

A payload is JSON text. It is parsed once into a map of top-level key to value
text: key presence stays visible (a JSON null value is a present key with a
NULL value) and nested arrays and objects come back as compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyard.schema import EVENT_CLASSES, SLOT_ORDER


def payload_map(payload: Column) -> Column:
    """Parse payload text into map<key, value text>; NULL when the text is not a JSON object."""
    return F.from_json(payload, "map<string,string>")


def has_key(m: Column, key: str) -> Column:
    """True when the parsed payload has `key`, even with a JSON null value."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def slot_of_class(event_class: Column, prefix: str = "") -> Column:
    """The payload text in the slot named by `event_class` (NULL for unknown classes).

    prefix: path of the struct holding the slots, for example "raw.".
    """
    expr = None
    for c in EVENT_CLASSES:
        slot = F.col(f"{prefix}{c}")
        expr = F.when(event_class == c, slot) if expr is None else expr.when(event_class == c, slot)
    return expr


def first_filled_slot() -> Column:
    """The first non-null payload slot in slot order, NULL when every slot is empty."""
    return F.coalesce(*[F.col(c) for c in SLOT_ORDER])


def filled_slots() -> Column:
    """Names of the non-null payload slots, in slot order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in SLOT_ORDER]),
        lambda x: x.isNotNull())


def event_fields(m: Column) -> dict[str, Column]:
    """Time, type, subclass and recipients of a parsed payload.

    Key presence picks the branch, complaint first: a payload with
    complaintSubType is a complaint, else one with bounceType is a bounce.
    A null or missing type or subtype inside a taken branch reads 'none';
    recipients are compact JSON text, '[]' when null or missing.
    """
    is_complaint = has_key(m, "complaintSubType")
    is_bounce = has_key(m, "bounceType")

    def lower_or_none(key: str) -> Column:
        return F.coalesce(F.lower(m[key]), F.lit("none"))

    def recipients(key: str) -> Column:
        return F.coalesce(m[key], F.lit("[]"))

    return {
        "event_time": F.when(has_key(m, "timestamp"), m["timestamp"]).otherwise(F.lit("")),
        "event_type": (F.when(is_complaint, lower_or_none("complaintSubType"))
                       .when(is_bounce, lower_or_none("bounceType")).otherwise(F.lit(""))),
        "event_subclass": (F.when(is_complaint, lower_or_none("complaintFeedbackType"))
                           .when(is_bounce, lower_or_none("bounceSubType")).otherwise(F.lit(""))),
        "event_recipients": (F.when(is_complaint, recipients("complainedRecipients"))
                             .when(is_bounce, recipients("bouncedRecipients")).otherwise(F.lit("[]"))),
    }


RECIPIENT_ELEMENT = "array<struct<emailAddress:string,status:string,diagnosticCode:string,action:string>>"


def recipient_elements(recipients_json: Column) -> Column:
    """Recipient list JSON text as an array of structs with address, status, code and action."""
    return F.from_json(recipients_json, RECIPIENT_ELEMENT)


def string_array(json_text: Column) -> Column:
    """A JSON array of strings as array<string>."""
    return F.from_json(json_text, "array<string>")
