"""Replace PII with surrogates, pseudonymising text while keeping it readable."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ringmeter.llm.batches import struct_array, make_text_udf
from ringmeter.llm.frames import unique_column_name
from ringmeter.llm.privacy.entities import PII_PREFILTER_PATTERN, Mention, find_mentions
from ringmeter.llm.privacy.surrogates import SurrogateGenerator, normalise_entity

_MAX_SURROGATE_ATTEMPTS = 100
_MENTIONS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)


def _resolve_surrogate_collisions(
    entities: Mapping[str, tuple[str, str]], generator: SurrogateGenerator
) -> dict[str, int]:
    """Map each entity to the step of its first candidate that is not in the text or assigned to another entity.

    If a text contains nearly all values of a given format, every attempt may collide. The entity then falls
    back to its first candidate, which is still distinct from every other entity's surrogate.
    """
    used_values = set(entities)
    steps = dict.fromkeys(entities, 1)
    pending = sorted(entities)
    for step in range(1, _MAX_SURROGATE_ATTEMPTS + 1):
        collisions = []
        for entity in pending:
            kind, value = entities[entity]
            candidate = normalise_entity(kind, generator.candidate(kind, value, step))
            if candidate in used_values:
                collisions.append(entity)
            else:
                used_values.add(candidate)
                steps[entity] = step
        if not (pending := collisions):
            break
    return steps


def replace_in_text(
    text: str, generator: SurrogateGenerator
) -> tuple[str, list[Mention]]:
    """Return the pseudonymised text and the spans of the surrogates within it."""
    mentions = find_mentions(text)
    surface_forms = dict.fromkeys(
        (kind, text[start:end]) for start, end, kind in mentions
    )
    steps = _resolve_surrogate_collisions(
        {normalise_entity(*form): form for form in surface_forms}, generator
    )
    surrogate_by_form = {
        form: generator.candidate(*form, steps[normalise_entity(*form)])
        for form in surface_forms
    }

    segments = []
    output_mentions = []
    position = 0
    offset = 0
    for start, end, kind in mentions:
        surrogate = surrogate_by_form[kind, text[start:end]]
        segments += [text[position:start], surrogate]
        output_mentions.append(
            Mention(start + offset, start + offset + len(surrogate), kind)
        )
        position = end
        offset = offset + len(surrogate) - (end - start)
    return "".join([*segments, text[position:]]), output_mentions


def pseudonymise(text: Column, key: bytes) -> Column:
    """Return a struct of the pseudonymised ``text`` and ``entities``, the span and kind of each surrogate."""
    if not key:
        raise ValueError("surrogates need a secret key")
    generator = SurrogateGenerator(key)

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        may_have_pii = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(
            False
        )
        results = [
            replace_in_text(doc, generator)
            for doc in texts.filter(may_have_pii).to_pylist()
        ]
        mask = may_have_pii.to_numpy(zero_copy_only=False)
        return struct_array(
            text=pc.replace_with_mask(
                texts,
                may_have_pii,
                pa.array([new_text for new_text, _ in results], texts.type),
            ),
            entities=pa.array(
                [[], *(mentions for _, mentions in results)], _MENTIONS_TYPE
            ).take(np.cumsum(mask) * mask),
        )

    return make_text_udf(
        pseudonymise_batch,
        "text string, entities array<struct<start: long, end: long, kind: string>>",
    )(text)


def with_surrogates(
    docs: DataFrame, key: bytes, text_column: str = "text"
) -> DataFrame:
    """Replace PII in each document's full text and add an ``entities`` column, without a shuffle.

    Detects names, e-mail and IP addresses, phone, card, bank account and social security numbers, and
    secrets. Surrogates preserve the original format and script, and the gender of names. Within a document,
    all mentions of an entity share one surrogate, distinct entities get distinct surrogates, and no surrogate
    collides with an original value. For a given ``key``, an entity has the same surrogate across documents,
    unless a collision forces it to use its next candidate. Nulls and texts without PII are unchanged.
    """
    temp_column = unique_column_name(docs, "replaced")
    replaced_df = docs.withColumn(
        temp_column, pseudonymise(col(text_column).cast("string"), key)
    )
    return replaced_df.withColumns(
        {text_column: col(temp_column).text, "entities": col(temp_column).entities}
    ).drop(temp_column)
