"""Corpus deobfuscation using a character model of any size.

If the n-gram counts are within the broadcast threshold, they are broadcast and each task decodes
its own tokens. Otherwise they remain a distributed table: each distinct suspicious token is joined
to the counts reachable from its lattice and decoded once, and the decoded tokens are joined back to
the texts that contain them. Both strategies produce the same output.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import settings
from claimspark.llm.character_model import (
    BOUNDARY,
    CharacterCounts,
    CharacterModel,
    required_suffixes,
)
from claimspark.llm.deobfuscation import (
    Deobfuscator,
    decode,
    reachable_ngrams,
    suspects,
)
from claimspark.llm.documents import (
    map_text_batches,
    apply_text_udf,
    text_or_empty,
    with_lookup_columns,
)
from claimspark.operators.joins import SizedTable, join_lookup, with_salt
from claimspark.sources.workspace import stage

# Each token needs tens of n-gram counts per character, so process tokens in small slices.
_TOKEN_SLICE_BYTES = 16 * 1024


def with_deobfuscated_text(
    docs: DataFrame,
    counts: CharacterCounts,
    output: str,
    postprocess: Callable[[pa.Array], pa.Array] = lambda restored: restored,
    schema: str = "string",
) -> DataFrame:
    """Add an ``output`` column with the deobfuscated text, after applying ``postprocess``."""
    if counts.ngrams.is_small:
        deobfuscator = docs.sparkSession.sparkContext.broadcast(
            Deobfuscator.of(counts.model())
        )
        column = apply_text_udf(
            lambda texts: postprocess(deobfuscator.value.restore(texts)), schema
        )
        return docs.withColumn(output, column)

    def apply_corrections(texts: pa.Array, corrections: pa.ListArray) -> pa.Array:
        replacements = dict(
            zip(*(field.to_pylist() for field in corrections.flatten().flatten()))
        )
        return postprocess(
            Deobfuscator(
                lambda token: replacements.get(token, token + BOUNDARY)
            ).restore(texts)
        )

    def derive_columns(lookup: Column) -> dict[str, Column]:
        return {
            output: apply_text_udf(
                apply_corrections, schema, beside=lookup["corrections"]
            )
        }

    return with_lookup_columns(
        docs, _build_corrections(docs, counts), derive_columns, _text_key
    )


def _text_key() -> Column:
    """Hash the text into a join key so that duplicate texts share their corrections.

    Hash collisions are harmless because each text only uses the corrections for its own tokens.
    """
    return F.xxhash64(text_or_empty()).alias("key")


def _build_corrections(docs: DataFrame, counts: CharacterCounts) -> DataFrame:
    """Collect the tokens changed by decoding, with their decoded forms, for each text ``key``."""
    suspect_tokens = docs.select(
        _text_key(), apply_text_udf(suspects, "array<string>").alias("own")
    )
    occurrences = stage(suspect_tokens.select("key", F.explode("own").alias("text")))
    decoded = _decode_tokens(occurrences.select("text").distinct(), counts)
    changed = SizedTable.of(
        decoded.where(F.col("reading") != F.concat("text", F.lit(BOUNDARY)))
    )
    joined = changed.join_to(with_salt(occurrences), ["text"], "inner")
    return joined.groupBy("key").agg(
        F.collect_set(F.struct("text", "reading")).alias("corrections")
    )


def _decode_tokens(tokens: DataFrame, counts: CharacterCounts) -> DataFrame:
    """Decode each distinct token in the ``text`` column into a ``reading`` column."""
    repartitioned = tokens.repartition(
        settings.SHUFFLE_PARTITIONS.get(tokens.sparkSession), "text"
    )
    tokens = stage(repartitioned.withColumn("token", F.monotonically_increasing_id()))
    suffixes = apply_text_udf(
        _required_token_suffixes, "array<long>", _TOKEN_SLICE_BYTES
    ).alias("needs")
    token_suffixes = stage(
        tokens.select("token", suffixes).select(
            "token", F.explode("needs").alias("ending")
        )
    )
    suffix_counts = SizedTable.of(counts.endings()).join_to(
        with_salt(token_suffixes), ["ending"], "inner"
    )
    counts_agg = F.collect_list(F.struct("ending", "seen", "follow")).alias("endings")
    enriched = join_lookup(
        tokens, suffix_counts.groupBy("token").agg(counts_agg), ["token"]
    )
    return map_text_batches(
        enriched, _decode_each, "text string, reading string", _TOKEN_SLICE_BYTES
    )


def _required_token_suffixes(tokens: pa.Array) -> pa.Array:
    suffixes = (
        required_suffixes(reachable_ngrams(token)) for token in tokens.to_pylist()
    )
    return pa.array(suffixes, pa.list_(pa.int64()))


def _decode_each(batch: pa.RecordBatch) -> pa.RecordBatch:
    models = (
        CharacterModel.of_endings(counts.as_py() or []) for counts in batch["endings"]
    )
    decoded = pa.array(map(decode, models, batch["text"].to_pylist()), pa.string())
    return pa.record_batch({"text": batch["text"], "reading": decoded})
