"""Column masks for personal data.

A reader outside the personal-data group sees an e-mail cut to its first two
characters plus a fixed domain, and a fixed phone placeholder. A NULL e-mail stays
NULL; a NULL phone still shows the placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group whose members see personal data unmasked.
PII_GROUP = "pii-authorized"
# Group whose members see every region's rows.
GLOBAL_GROUP = "global-access"
# Suffix that replaces all but the first two characters of a masked e-mail.
EMAIL_MASK_SUFFIX = "***@masked.com"
# What a masked phone number shows.
PHONE_MASK = "***-***-****"


def mask_email(email: Column, allowed: Column) -> Column:
    """E-mail as stored when allowed, else its first two characters and a fixed suffix."""
    return F.when(allowed, email).otherwise(
        F.concat(F.substring(email, 1, 2), F.lit(EMAIL_MASK_SUFFIX)))


def mask_phone(phone: Column, allowed: Column) -> Column:
    """Phone as stored when allowed, else a fixed placeholder (also for NULL)."""
    return F.when(allowed, phone).otherwise(F.lit(PHONE_MASK))


def in_group(groups: Column, group: str) -> Column:
    """True when the reader's group list holds exactly this group; false for no reader."""
    return F.coalesce(F.array_contains(groups, F.lit(group)), F.lit(False))
