"""Normalized match keys for linking records of the same person. Each key is null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartier.functions.base import ColumnOrName, as_column

MIN_PHONE_DIGITS = 9

# A client key, email or phone number shared by more customer rows than this is treated as a placeholder.
PLACEHOLDER_ROW_THRESHOLD = 20


def client_key(id_client: ColumnOrName) -> Column:
    """Trim the client id, preserving case and leading zeros."""
    return F.nullif(F.trim(id_client), F.lit(""))


def mail_key(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address."""
    return F.when(as_column(email).contains("@"), F.lower(F.trim(email)))


def phone_key(phone: ColumnOrName) -> Column:
    """Strip all non-digit characters from a phone number."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
