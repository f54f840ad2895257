"""Domain vocabularies for race values, force severity, charge classes and file name conventions.

Disparity metrics, the coverage audit and features each have their own race mapping. The three differ on values
such as ``Asian`` and ``LATINO``; see ``race_spelling_crosswalk`` for a comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from duskline.functions.sql import literal
from duskline.functions.text import strip

RACES = ("White", "Black", "Hispanic", "Asian", "Other")
UNKNOWN_RACE = "Unknown"

# Disparity metrics: upper-case spellings of each race, and case-sensitive placeholders for missing values.
DISPARITY_SPELLINGS = {
    "White": ("W", "WHITE"),
    "Black": ("B", "BLACK"),
    "Hispanic": ("H", "HISPANIC"),
    "Asian": ("A",),
}
UNKNOWN_SPELLINGS = ("No Data", "Unknown", "Not Specified")

# Coverage audit: upper-case spellings of each bucket.
COVERAGE_SPELLINGS = {
    "White": ("W", "WHITE", "CAUCASIAN", "ANGLO", "NON-HISPANIC"),
    "Black": ("B", "BLACK", "AFRICAN AMERICAN", "BLACK OR AFRICAN AMERICAN"),
    "Hispanic": ("H", "L", "HISPANIC", "LATINO", "HISPANIC OR LATINO"),
    "Asian": (
        "A",
        "K",
        "C",
        "F",
        "P",
        "ASIAN",
        "ASIAN/PACIFIC ISLANDER",
        "ASIAN OR PACIFIC ISLANDER",
        "PACIFIC ISLANDER",
        "NAT HAWAIIAN/OTH PAC ISLANDER",
    ),
}
OTHER_BUCKET = "Other/Unknown"

# Features: upper-case synonyms that map to one canonical category before encoding.
FEATURE_SPELLINGS = {
    "WHITE": ("W", "CAUCASIAN", "ANGLO", "NON-HISPANIC"),
    "BLACK": ("B", "AFRICAN AMERICAN", "BLACK OR AFRICAN AMERICAN"),
    "HISPANIC": ("H", "L", "LATINO", "HISPANIC OR LATINO"),
    "ASIAN": (
        "A",
        "K",
        "C",
        "F",
        "P",
        "POLYNESIAN",
        "ASIAN/PACIFIC ISLANDER",
        "ASIAN OR PACIFIC ISLANDER",
    ),
    "OTHER": ("BI-RACIAL", "NATIVE AMER"),
    "UNKNOWN": ("NO DATA", "NOT SPECIFIED"),
}

# Force codes by severity, on a scale from 1 (bodily force, and anything not listed) to 5.
FORCE_CODES = {
    2: ("ChemIrritant",),
    3: ("TaserDeployed", "K9Lead", "BatonForce"),
    4: ("ImprovisedWeaponType",),
    5: ("ProjectileType", "FirearmType"),
}

# Charge groups, spelt as in the source data, classified by whether arrest is at the officer's discretion.
CHARGE_GROUPS = {
    "discretionary": (
        "Narcotic Drug Laws",
        "Miscellaneous Other Violations",
        "Drunkeness",
        "Liquor Laws",
        "Driving Under Influence",
        "Gambling",
        "Vagrancy",
    ),
    "nondiscretionary": (
        "Aggravated Assault",
        "Robbery",
        "Burglary",
        "Vehicle Theft",
        "Larceny",
        "Homicide",
        "Rape",
        "Other Assaults",
    ),
}

# Substrings of the upper-cased file name that include or exclude it as a police event file.
EVENT_FILE_MARKERS = (
    "UOF",
    "FORCE",
    "OIS",
    "STOPS",
    "ARRESTS",
    "INCIDENT",
    "VEHICLE-STOP",
    "VEHICLE_STOP",
    "FIELD-INTERVIEW",
    "FIELD_INTERVIEW",
)
OTHER_FILE_MARKERS = ("METADATA", "ACS_")

# Substrings of the upper-cased file name that determine its incident type. The first match wins.
INCIDENT_TYPE_MARKERS = {
    "Vehicle Stops": ("VEHICLE-STOP", "STOPS"),
    "Use of Force": ("UOF", "FORCE"),
    "Arrests": ("ARREST",),
    "Officer-Involved": ("OIS",),
    "Incident Reports": ("INCIDENT",),
}


def disparity_race(recorded: str) -> str:
    """Map a raw race value to one of ``RACES``, or to ``UNKNOWN_RACE`` if it is missing."""
    mapped_race = f"coalesce({_lookup_category(f'upper({strip(recorded)})', DISPARITY_SPELLINGS)}, 'Other')"
    return f"if({strip(recorded)} NOT IN ({', '.join(map(literal, UNKNOWN_SPELLINGS))}), {mapped_race}, '{UNKNOWN_RACE}')"


def coverage_bucket(recorded: str) -> str:
    """Map a raw race value to its coverage audit bucket."""
    return f"coalesce({_lookup_category(f'upper({strip(recorded)})', COVERAGE_SPELLINGS)}, '{OTHER_BUCKET}')"


def feature_race(recorded: str) -> str:
    """Upper-case a race value and map known synonyms. Other values pass through; the string ``NaN`` becomes null."""
    normalized = f"upper({strip(recorded)})"
    return f"nullif(coalesce({_lookup_category(normalized, FEATURE_SPELLINGS)}, {normalized}), 'NAN')"


def force_severity(force_code: str) -> str:
    """Map a use-of-force code to a severity from 1 to 5."""
    return f"coalesce({_lookup_category(force_code, FORCE_CODES)}, 1)"


def charge_class(charge_group: str) -> str:
    """Classify a charge group as ``discretionary`` or ``nondiscretionary``, or null if it is unmapped."""
    return _lookup_category(charge_group, CHARGE_GROUPS)


def is_event_file(file_name: str) -> str:
    """Check whether a file's base name indicates police events rather than census data or metadata."""
    return f"({_contains_any_marker(file_name, EVENT_FILE_MARKERS)} AND NOT {_contains_any_marker(file_name, OTHER_FILE_MARKERS)})"


def incident_type(file_name: str) -> str:
    """Infer the incident type from a file's base name."""
    when_clauses = (
        f"WHEN {_contains_any_marker(file_name, markers)} THEN '{type_name}'"
        for type_name, markers in INCIDENT_TYPE_MARKERS.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE 'Other' END"


def department_id(file_name: str) -> str:
    """Extract the source department ID: the file's base name up to the first underscore, or null if it has none."""
    return f"if(contains({file_name}, '_'), substring_index({file_name}, '_', 1), NULL)"


def _lookup_category(value: str, categories: Mapping[str | int, Iterable[str]]) -> str:
    entries = (
        f"{literal(member)}, {literal(name)}"
        for name, members in categories.items()
        for member in members
    )
    return f"try_element_at(map({', '.join(entries)}), {value})"


def _contains_any_marker(file_name: str, markers: Iterable[str]) -> str:
    return "({})".format(
        " OR ".join(
            f"contains(upper({file_name}), {literal(marker)})" for marker in markers
        )
    )
