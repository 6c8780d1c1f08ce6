"""Normalize claim code columns and enrich them with descriptions from the code dictionaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.codes import (
    UNKNOWN,
    CategoryRule,
    CodeKind,
    code_category,
    count_non_null_codes,
    has_code,
    normalize_code,
    normalize_code_columns,
    primary_procedure,
    zero_pad,
)
from claimspark.operators.columns import with_codegen_barrier, reorder_columns
from claimspark.operators.joins import SizedTable
from claimspark.schema import (
    CODE_COLUMNS_BY_KIND,
    DIAGNOSIS_CODE_COLUMNS,
    PROCEDURE_CODE_COLUMNS,
)

ALL_SLOTS = (*DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS)
CATEGORY_COLUMNS = tuple(f"{slot}_category" for slot in ALL_SLOTS)

Slots = Mapping[CodeKind, Sequence[str]]

# Lookup entry layout: normalized code, category per code kind, then descriptions if available.
_DESCRIPTION_COLUMNS = {
    kind: (f"{kind}_long", f"{kind}_short") for kind in CODE_COLUMNS_BY_KIND
}
_LOOKUP_FIELDS = (
    "code",
    *CODE_COLUMNS_BY_KIND,
    *_DESCRIPTION_COLUMNS["diagnosis"],
    *_DESCRIPTION_COLUMNS["procedure"],
)
# Number of slot lookups that fit in one generated method, without and with descriptions.
_SLOTS_PER_METHOD, _DESCRIBED_PER_METHOD = 8, 4


def unpivot_code_slots(
    claims: DataFrame, id_cols: Sequence[str], slots: Slots = CODE_COLUMNS_BY_KIND
) -> DataFrame:
    """Unpivot non-null code slots into rows of ``code_kind``, ``slot`` and raw ``cell``."""
    stack_args = [
        f"'{kind}', {position}, {name}"
        for kind, names in slots.items()
        for position, name in enumerate(names, start=1)
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (code_kind, slot, cell)"
    )
    return claims.selectExpr(*id_cols, stack_expr).where(F.isnotnull("cell"))


def parse_codes(df: DataFrame) -> DataFrame:
    """Replace the raw ``cell`` with its normalized ``code``, dropping rows without a code."""
    raw_code = F.col("cell")
    return (
        df.where(has_code(raw_code))
        .withColumn("code", normalize_code(raw_code))
        .drop("cell")
    )


def count_code_occurrences(
    claims: DataFrame, slots: Slots = CODE_COLUMNS_BY_KIND
) -> DataFrame:
    """Count occurrences of each ``code_kind`` and ``code`` across the code slots."""
    # Aggregate first so that normalization runs once per distinct raw code.
    raw_counts = (
        unpivot_code_slots(claims, (), slots).groupBy("code_kind", "cell").count()
    )
    codes = F.array_compact(normalize_code_columns(["cell"]))
    normalized_df = raw_counts.select(
        "code_kind", F.explode(codes).alias("code"), "count"
    )
    return normalized_df.groupBy("code_kind", "code").agg(F.sum("count").alias("uses"))


def normalize_dictionary(dictionary: DataFrame, kind: CodeKind) -> DataFrame:
    """Zero-pad a dictionary's codes and deduplicate on the resulting ``code``.

    When padded codes collide, as with 317 and 0317, keep the entry with the longer original code
    so that joining to this table never duplicates claims.
    """
    code = F.col(f"{kind}_code")
    entry = F.max(
        F.struct(
            F.length(code).alias("length"), "long_description", "short_description"
        )
    )
    entries = dictionary.groupBy(zero_pad(code).alias("code")).agg(entry.alias("entry"))
    return entries.select("code", "entry.long_description", "entry.short_description")


@dataclass(frozen=True)
class CodeLookup:
    """Lookup table from each raw code in ``claims`` to its normalized code and metadata.

    Distinct raw codes are few relative to their occurrences, so the string rules run once per
    distinct value and each slot needs one lookup. The table remains valid for the same claims
    after they are joined to other tables.
    """

    claims: DataFrame
    entries: SizedTable

    @classmethod
    def of(
        cls,
        claims: DataFrame,
        rule: CategoryRule = "value",
        dictionaries: Mapping[CodeKind, DataFrame] | None = None,
    ) -> CodeLookup:
        """Build the lookup from materialized claims. Only `describe` needs ``dictionaries``."""
        raw_df = (
            claims.select(F.explode(F.array(*ALL_SLOTS)).alias("cell"))
            .dropna()
            .distinct()
        )
        # The explode stops the optimizer from inlining normalization into every category rule.
        normalized_code = F.explode(F.array(normalize_code(F.col("cell"))))
        table, code = raw_df.withColumn("code", normalized_code).dropna(), F.col("code")
        table = table.withColumns(
            {kind: code_category(code, kind, rule) for kind in CODE_COLUMNS_BY_KIND}
        )
        for kind, dictionary in (dictionaries or {}).items():
            desc_df = normalize_dictionary(dictionary, kind).toDF(
                "key", *_DESCRIPTION_COLUMNS[kind]
            )
            join_key = zero_pad(code) if kind == "procedure" else code
            table = table.join(desc_df, join_key == F.col("key"), "left").drop("key")
        # Unlike a struct, an array is not pruned per slot, so all lookups share one broadcast.
        entry = F.array(
            *(name for name in _LOOKUP_FIELDS if name in table.columns)
        ).alias("entry")
        return cls(claims, SizedTable.of(table.select("cell", entry)))

    def categorize(self, rows: DataFrame) -> DataFrame:
        """Normalize all codes and add categories, ``primary_procedure`` and ``num_procedures``."""
        return self._look_up(rows, {})

    def describe(self, rows: DataFrame) -> DataFrame:
        """Apply `categorize` and add code descriptions and unknown-code flags."""
        sources = {"primary_procedure": (PROCEDURE_CODE_COLUMNS[0], "procedure")}
        sources |= {slot: (slot, "diagnosis") for slot in DIAGNOSIS_CODE_COLUMNS}
        desc_fields = {
            f"{name}_{length}_desc": (slot, f"{kind}_{length}")
            for name, (slot, kind) in sources.items()
            for length in ("long", "short")
        }
        return flag_unknown_codes(self._look_up(rows, desc_fields))

    def clean(self, rows: DataFrame) -> DataFrame:
        """Apply `describe`, then drop the code columns."""
        return self.describe(rows).drop("diagnosis_group_code", *ALL_SLOTS)

    def _look_up(
        self, rows: DataFrame, desc_fields: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        kinds = {
            slot: kind for kind, slots in CODE_COLUMNS_BY_KIND.items() for slot in slots
        }
        enriched_df = with_codegen_barrier(rows)
        for slots in batched(
            kinds, _DESCRIBED_PER_METHOD if desc_fields else _SLOTS_PER_METHOD
        ):
            entry_cols = {slot: f"_{slot}" for slot in slots}
            exprs = {
                name: _lookup_field_sql(*source)
                for name, source in desc_fields.items()
                if source[0] in slots
            }
            for slot in slots:
                exprs[slot] = _lookup_field_sql(slot, "code")
                exprs[f"{slot}_category"] = (
                    f"coalesce({_lookup_field_sql(slot, kinds[slot])}, '{UNKNOWN}')"
                )
            enriched_df = self.entries.look_up(enriched_df, entry_cols, self.claims)
            enriched_df = enriched_df.withColumns(
                {name: F.expr(sql) for name, sql in exprs.items()}
            )
            enriched_df = with_codegen_barrier(enriched_df.drop(*entry_cols.values()))
        procedures = list(map(F.col, PROCEDURE_CODE_COLUMNS))
        summary = {
            "primary_procedure": primary_procedure(procedures[0]),
            "num_procedures": count_non_null_codes(procedures),
        }
        column_order = [*rows.columns, *CATEGORY_COLUMNS, *summary, *desc_fields]
        return reorder_columns(enriched_df.withColumns(summary), column_order)


def flag_unknown_codes(df: DataFrame) -> DataFrame:
    """Flag claims with an unknown primary procedure or unknown codes in most diagnosis slots.

    A code is unknown if it has no description. Empty slots do not count as unknown.
    """
    num_unknown = sum(
        (F.isnotnull(slot) & F.isnull(f"{slot}_long_desc")).cast("int")
        for slot in DIAGNOSIS_CODE_COLUMNS
    )
    procedure_desc = F.coalesce(
        "primary_procedure_long_desc", "primary_procedure_short_desc"
    )
    has_procedure = F.col("primary_procedure") != UNKNOWN
    return df.withColumns(
        {
            "flag_unknown_procedures": has_procedure & procedure_desc.isNull(),
            "flag_unknown_diagnoses": num_unknown > len(DIAGNOSIS_CODE_COLUMNS) // 2,
        }
    )


def _lookup_field_sql(slot: str, field: str) -> str:
    """Return the SQL expression that extracts ``field`` from a slot's lookup entry."""
    return f"_{slot}[{_LOOKUP_FIELDS.index(field)}]"
