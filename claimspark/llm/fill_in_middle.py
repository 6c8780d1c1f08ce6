"""Fill-in-the-middle (FIM) training data (Bavarian et al., 2022), generated in pure Spark SQL.

Each text is split at two unit boundaries, such as line ends, and its middle is moved to the end so
that a left-to-right model learns infilling. ``regexp_count`` counts the units, and a per-row regex
with quantified groups captures the prefix, middle and suffix in one match. The quantifiers are
possessive, so no backtracking state is kept and a million-line text does not overflow the stack.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.llm.documents import text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Successive left-to-right matches of each pattern cover any text without gaps.
UNIT_PATTERNS = {
    "line": r"[^\n]*+\n|[^\n]++",
    "word": r"\S++\s*+|\s++",
    "character": r"(?s:.)",
}

_PREFIX, _MIDDLE, _SUFFIX = 1, 2, 3
# Output order of the capture groups for each FIM format.
_LAYOUTS = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}
_HASH_DIGITS = 8


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, using suffix-first order for ``spm_percent`` of those.

    All randomness is derived from the SHA-256 of ``seed`` and the document id, so results are
    deterministic across reruns and task retries. No shuffle is required.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    prefix_marker: str = "<P>"
    middle_marker: str = "<M>"
    suffix_marker: str = "<S>"

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"unit must be one of {sorted(UNIT_PATTERNS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must be from 0 to 100")
        if _can_overlap(list(self._markers.values())):
            raise ValueError("markers must not be empty, contain each other or overlap")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

        Texts that are null, empty or contain a marker stay ``plain``: the output is the original
        text (empty if null) and both lengths are null. Long texts are not truncated. Equal split
        points give an empty middle. Null ids hash as empty strings, and duplicate rows are split
        identically. Existing columns with these five names are replaced and others pass through.
        Empty input returns no rows.
        """
        text = text_or_empty()
        form = F.col("form")
        output = F.col("output")
        annotated = docs.withColumns(
            {
                "n_units": F.regexp_count(text, F.lit(UNIT_PATTERNS[self.unit])).cast(
                    "long"
                ),
                "form": self._form(text),
            }
        )
        template = F.when(form == PSM, self._template(PSM)).otherwise(
            self._template(SPM)
        )
        rearranged = F.regexp_replace(text, self._pattern(F.col("n_units")), template)
        transformed = annotated.withColumn(
            "output", F.when(form == PLAIN, text).otherwise(rearranged)
        )
        return transformed.withColumns(
            {
                "prefix_chars": F.length(self._piece(output, form, _PREFIX)).cast(
                    "long"
                ),
                "middle_chars": F.length(self._piece(output, form, _MIDDLE)).cast(
                    "long"
                ),
            }
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the exact original text from the output of `transform`."""
        segments = (
            self._piece(output, form, group) for group in (_PREFIX, _MIDDLE, _SUFFIX)
        )
        return F.when(form == PLAIN, output).otherwise(F.concat(*segments))

    @property
    def _markers(self) -> dict[int, str]:
        markers = self.prefix_marker, self.middle_marker, self.suffix_marker
        return dict(zip((_PREFIX, _MIDDLE, _SUFFIX), markers, strict=True))

    def _draw(self, index: int) -> Column:
        """Return an independent pseudorandom unsigned 32-bit value per document and ``index``."""
        hash_input = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")
        )
        hex_digits = F.substring(
            F.sha2(hash_input, 256), index * _HASH_DIGITS + 1, _HASH_DIGITS
        )
        return F.conv(hex_digits, 16, 10).cast("long")

    def _form(self, text: Column) -> Column:
        is_plain = (text == "") | (self._draw(2) % 100 >= self.percent)
        for marker in self._markers.values():
            is_plain |= text.contains(marker)
        return (
            F.when(is_plain, PLAIN)
            .when(self._draw(3) % 100 < self.spm_percent, SPM)
            .otherwise(PSM)
        )

    def _pattern(self, num_units: Column) -> Column:
        split_a, split_b = (self._draw(index) % (num_units + 1) for index in (0, 1))
        capture_group = f"((?:{UNIT_PATTERNS[self.unit]}){{%d}}+)"
        sizes = F.least(split_a, split_b), F.abs(split_a - split_b)
        return F.format_string(rf"\A{capture_group}{capture_group}((?s:.*+))", *sizes)

    def _template(self, form: str) -> str:
        def escape_marker(marker: str) -> str:
            return marker.replace("\\", r"\\").replace("$", r"\$")

        return "".join(
            f"{escape_marker(self._markers[group])}${group}" for group in _LAYOUTS[form]
        )

    def _piece(self, output: Column, form: Column, group: int) -> Column:
        """Extract the segment between a group's marker and the next, or null for plain output."""
        after_marker = F.substring_index(output, self._markers[group], -1)
        if group == _MIDDLE:
            return F.when(form != PLAIN, after_marker)
        segment = F.lit(None)
        for name, layout in _LAYOUTS.items():
            next_marker = self._markers[layout[layout.index(group) + 1]]
            segment = F.when(
                form == name, F.substring_index(after_marker, next_marker, 1)
            ).otherwise(segment)
        return segment


def _can_overlap(markers: list[str]) -> bool:
    """Check whether markers can nest or overlap, which would make restoring the text ambiguous."""
    nested = any(inner in outer for inner, outer in permutations(markers, 2))
    return nested or any(
        right.startswith(left[start:])
        for left, right in product(markers, repeat=2)
        for start in range(1, len(left))
    )
