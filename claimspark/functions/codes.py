"""Normalization, padding and categorization of ICD-9 diagnosis and procedure codes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimspark.functions.values import folded_literal

CodeKind = Literal["diagnosis", "procedure"]
CategoryRule = Literal["value", "prefix"]

UNKNOWN = "Unknown"
PADDED_WIDTH = 4

# Placeholder strings that export tools write for missing codes.
MISSING_TOKENS = ("nan", "NaN", "NAN", "<NA>")

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Diagnosis categories as (first chapter number, last chapter number, label).
DIAGNOSIS_RANGES = (
    (1, 139, "Infectious & Parasitic Diseases"),
    (140, 239, "Neoplasms"),
    (240, 279, "Endocrine, Nutritional, and Metabolic Diseases"),
    (280, 289, "Diseases of the Blood"),
    (290, 319, "Mental Disorders"),
    (320, 389, "Diseases of the Nervous System and Sense Organs"),
    (390, 459, "Diseases of the Circulatory System"),
    (460, 519, "Diseases of the Respiratory System"),
    (520, 579, "Diseases of the Digestive System"),
    (580, 629, "Diseases of the Genitourinary System"),
    (630, 679, "Pregnancy, Childbirth, and the Puerperium"),
    (680, 709, "Diseases of the Skin and Subcutaneous Tissue"),
    (710, 739, "Diseases of the Musculoskeletal System"),
    (740, 759, "Congenital Anomalies"),
    (780, 799, "Symptoms, Signs, and Ill-Defined Conditions"),
    (800, 999, "Injury and Poisoning"),
)

# Procedure categories as (first chapter number, last chapter number, label).
PROCEDURE_RANGES = (
    (0, 0, "Miscellaneous Diagnostic & Therapeutic Procedures"),
    (1, 5, "Procedures on the Nervous System"),
    (6, 7, "Procedures on the Endocrine System"),
    (8, 16, "Procedures on the Eye & Ear"),
    (17, 20, "Operations on the Cardiovascular System"),
    (21, 29, "Operations on the Respiratory System"),
    (30, 34, "Operations on the Digestive System"),
    (35, 39, "Cardiovascular Procedures"),
    (40, 41, "Procedures on the Lymphatic & Hemic System"),
    (42, 54, "Procedures on the Digestive System"),
    (55, 59, "Procedures on the Urinary System"),
    (60, 64, "Procedures on the Male Genital Organs"),
    (65, 71, "Procedures on the Female Genital Organs"),
    (72, 75, "Obstetric & Gynecological Procedures"),
    (76, 84, "Orthopedic Procedures"),
    (85, 86, "Operations on the Breast and Skin"),
    (87, 99, "Radiology, Physical Therapy, and Other Miscellaneous Procedures"),
)

CATEGORY_RANGES = {"diagnosis": DIAGNOSIS_RANGES, "procedure": PROCEDURE_RANGES}

_MISSING_CODE_PATTERN = (
    "|".join(MISSING_TOKENS) + r"|\A\p{IsWhite_Space}*+(?:\.0)?\p{IsWhite_Space}*+\z"
)


def has_code(cell: Column) -> Column:
    """Check that a raw value is not null or blank and contains no missing-value placeholder."""
    return cell.isNotNull() & ~cell.rlike(_MISSING_CODE_PATTERN)


def nullify_tokens(cell: Column) -> Column:
    """Replace blanks and missing-value placeholders with null."""
    return F.when(has_code(cell), cell)


def normalize_code(cell: Column) -> Column:
    """Trim and uppercase a raw code, and drop the ".0" suffix left by float exports."""
    trimmed = F.btrim(nullify_tokens(cell), F.lit(WHITE_SPACE))
    normalized = F.regexp_replace(F.upper(trimmed), r"\.0\z", "")
    # Fast path: nearly all values are null or already clean, which takes one anchored match to check.
    return F.when(cell.isNull() | cell.rlike(r"\A[0-9EV]++\z"), cell).otherwise(
        normalized
    )


def normalize_code_columns(code_cols: Sequence[str]) -> Column:
    """Normalize the given code columns into an array, with null for each missing code."""
    return F.transform(F.array(*code_cols), normalize_code)


def zero_pad(code: Column, width: int = PADDED_WIDTH) -> Column:
    """Left-pad ``code`` with zeros to ``width`` characters. Longer codes are not truncated."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def primary_procedure(first_code: Column) -> Column:
    """Zero-pad a claim's first procedure code to match the dictionary; Unknown if null."""
    return F.coalesce(zero_pad(first_code), F.lit(UNKNOWN))


def count_non_null_codes(codes: Sequence[Column]) -> Column:
    """Count the non-null codes in each row."""
    return sum(code.isNotNull().cast("int") for code in codes)


def code_category(code: Column, kind: CodeKind, rule: CategoryRule = "value") -> Column:
    """Map a normalized code to its category, or Unknown if it is missing or unmatched.

    The ``value`` rule, used for model features, parses the whole code as a number and matches it
    against each range's chapter bounds multiplied by 100. The ``prefix`` rule takes the chapter
    from the leading digits, as ICD-9 defines it.
    """
    if rule == "value":
        digits, scale = code, 100
    elif rule == "prefix":
        digits, scale = _chapter_digits(code, kind), 1
    else:
        raise ValueError(f"unknown category rule {rule!r}")
    return (
        F.when(code.isNull(), UNKNOWN)
        .when(code.startswith("V"), "V-Codes")
        .when(code.startswith("E"), "E-Codes")
        .when(
            code.rlike(r"\A[0-9]+\z"), _range_label(digits.try_cast("int"), kind, scale)
        )
        .otherwise(UNKNOWN)
    )


def _chapter_digits(code: Column, kind: CodeKind) -> Column:
    return (
        F.substring(code, 1, 3)
        if kind == "diagnosis"
        else F.substring(zero_pad(code), 1, 2)
    )


def _range_label(number: Column, kind: CodeKind, scale: int) -> Column:
    """Look up the label of the range containing ``number``.

    The lookup table has two entries per chapter: one for its exact start and one for values
    between that and the next chapter.
    """
    ranges = CATEGORY_RANGES[kind]
    label_indices = [len(ranges)] * (2 * ranges[-1][1] + 1)
    for label_index, (first, last, _) in enumerate(ranges):
        label_indices[2 * first : 2 * last + 1] = [label_index] * (
            2 * (last - first) + 1
        )
    lookup_index = (F.floor(number / scale) + F.ceil(number / scale)).cast("int")
    labels = folded_literal([label for *_, label in ranges], "array<string>")
    matched_label = F.get(
        labels, F.get(folded_literal(label_indices, "array<int>"), lookup_index)
    )
    return F.coalesce(matched_label, F.lit(UNKNOWN))
