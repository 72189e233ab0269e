"""Text expressions for parsing the persona texts a language model returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two labels of the persona format, matched ignoring case and any
# asterisks (markdown bold) around them; group 1 is the rest of the line.
TITLE_LABEL = r"(?i)[*]*[ \t]*main character energy[ \t]*[*]*[ \t]*:[*]*([^\n]*)"
TASTE_LABEL = r"(?i)[*]*[ \t]*music taste[ \t]*[*]*[ \t]*:[*]*([^\n]*)"

# Separator between the persona title and its description: space, hyphen, space.
TITLE_SEPARATOR = " - "


def strip_space(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, carriage returns)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_field(c: Column) -> Column:
    """Trim outer white space and one pair of enclosing square brackets; empty gives null."""
    trimmed = strip_space(c)
    unbracketed = F.when(trimmed.rlike(r"^\[.*\]$"), strip_space(F.regexp_replace(trimmed, r"^\[(.*)\]$", "$1"))).otherwise(
        trimmed
    )
    return F.nullif(unbracketed, F.lit(""))


def normalize_line_ends(c: Column) -> Column:
    """Line feeds as line ends, carriage returns before them trimmed."""
    return F.regexp_replace(c, r"\r+(\n|$)", "$1")


def persona_title(text: Column) -> Column:
    rest = F.regexp_extract(text, TITLE_LABEL, 1)
    at = F.locate(TITLE_SEPARATOR, rest)
    return clean_field(F.when(at > 0, rest.substr(F.lit(1), at - 1)).otherwise(rest))


def persona_description(text: Column) -> Column:
    rest = F.regexp_extract(text, TITLE_LABEL, 1)
    at = F.locate(TITLE_SEPARATOR, rest)
    return clean_field(F.when(at > 0, rest.substr(at + F.lit(len(TITLE_SEPARATOR)), F.length(rest))))


def persona_taste(text: Column) -> Column:
    return F.lower(clean_field(F.regexp_extract(text, TASTE_LABEL, 1)))
