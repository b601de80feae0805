"""Display names, code labels and keys derived from provider and procedure columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``; a NULL part is written ``_null_``.

    ``concat_ws`` skips NULLs, so each part is coalesced first to keep positions stable.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def provider_name(entity_code: Column, last_org: Column, first: Column, middle: Column) -> Column:
    """Individuals: ``last, first mi`` with NULL parts empty, then trimmed; others: the org name."""
    person = F.trim(
        F.concat(
            F.coalesce(last_org, F.lit("")), F.lit(", "), F.coalesce(first, F.lit("")),
            F.lit(" "), F.coalesce(middle, F.lit("")),
        )
    )
    return F.when(entity_code == "I", person).otherwise(F.coalesce(last_org, F.lit("")))


def entity_type(entity_code: Column) -> Column:
    """``I`` Individual, ``O`` Organization, anything else (NULL included) Unknown; case-sensitive."""
    return (
        F.when(entity_code == "I", "Individual")
        .when(entity_code == "O", "Organization")
        .otherwise("Unknown")
    )


def provider_ruca_class(ruca: Column) -> Column:
    """Rural-urban class of one provider's RUCA code.

    The ranges leave gaps (3.5 is Unknown) and have no top (99 is Rural).
    """
    return (
        F.when(ruca.between(1, 3), "Metropolitan")
        .when(ruca.between(4, 6), "Micropolitan")
        .when(ruca.between(7, 9), "Small Town")
        .when(ruca >= 10, "Rural")
        .otherwise("Unknown")
    )


def state_ruca_class(below_4: Column, below_7: Column, below_10: Column) -> Column:
    """Class of a state's mean RUCA code, given the three threshold tests on the exact mean.

    A NULL mean fails every test and so is Rural.
    """
    return (
        F.when(below_4, "Metropolitan")
        .when(below_7, "Micropolitan")
        .when(below_10, "Small Town")
        .otherwise("Rural")
    )


def hcpcs_level(code: Column) -> Column:
    """``Level I (CPT)`` for codes starting with a digit, else ``Level II (HCPCS)``."""
    return F.when(code.rlike("^[0-9]"), "Level I (CPT)").otherwise("Level II (HCPCS)")


# Procedure categories by the first character of a Level II code (values must match the
# published dashboard's category names).
HCPCS_LETTER_CATEGORIES = [
    ("A", "Transportation & Medical Supplies"),
    ("B", "Enteral & Parenteral Therapy"),
    ("C", "Hospital Outpatient PPS"),
    ("D", "Dental Procedures"),
    ("E", "Durable Medical Equipment"),
    ("G", "Professional Services (Temporary)"),
    ("H", "Behavioral Health & Substance Use"),
    ("J", "Drugs & Biologics (Injectable)"),
    ("K", "DME (SADMERC Temporary)"),
    ("L", "Orthotics & Prosthetics"),
    ("M", "Medical Services"),
    ("P", "Pathology & Laboratory"),
    ("Q", "Temporary Codes"),
    ("R", "Diagnostic Radiology"),
    ("S", "Temporary National Codes"),
    ("T", "Medicaid State Codes"),
    ("V", "Vision, Hearing & Speech"),
]

# CPT categories by the first two characters, compared as text (inclusive ranges).
CPT_PREFIX_CATEGORIES = [
    ("00", "09", "Anesthesia"),
    ("10", "69", "Surgery"),
    ("70", "79", "Radiology"),
    ("80", "89", "Pathology & Lab (CPT)"),
    ("90", "99", "Evaluation, Management & Other"),
]


def hcpcs_category(code: Column) -> Column:
    """Category of a procedure code: letter rules first, then two-character text ranges, else Other."""
    first = F.substring(code, 1, 1)
    prefix = F.substring(code, 1, 2)
    expr = None
    for letter, label in HCPCS_LETTER_CATEGORIES:
        expr = F.when(first == letter, label) if expr is None else expr.when(first == letter, label)
    for lo, hi, label in CPT_PREFIX_CATEGORIES:
        expr = expr.when(prefix.between(lo, hi), label)
    return expr.otherwise("Other")
