"""Pseudonymizes personal data (PII) with keyed surrogates, so texts stay natural but no longer identify anyone.

Each entity maps to one surrogate across the corpus, regardless of formatting, and distinct entities map to distinct
surrogates. A candidate surrogate that collides with a real value in the corpus or with another entity's surrogate is
rejected, and the entity retries with a new candidate. Known given names are instead mapped by a keyed cyclic
permutation within their script and gender, and other given names are sampled from the same pools. Names are replaced
part by part, which keeps "Ms. Smith" consistent with "Mary Smith".

Implemented entirely in Spark SQL. Only documents that contain PII are shuffled.
"""

import hmac
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import names
from fleetlens.llm.entities import (
    IDENTIFIER_TYPES,
    WORD_START,
    RandomDraw,
    EntityType,
    keyed_seed,
)
from fleetlens.llm.expressions import with_column_no_pushdown
from fleetlens.llm.names import GIVEN_NAMES, HAN_NAME, NAME_PART, NamePools
from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize, release

_ENTITY_KEYS = ["value", "kind"]
_SPANS_SCHEMA = "array<struct<start: long, length: int, kind: string>>"
_IDENTIFIER_PATTERN = "|".join(
    entity_type.pattern for entity_type in IDENTIFIER_TYPES.values()
)
_PATTERN_ENTITY_TYPES = {
    **IDENTIFIER_TYPES,
    "full_name": EntityType(r"\p{IsHan}{1,3}", names.invent_han_name),
}
# After this many rejections the format is considered exhausted, and each retry adds one more character or name.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6


def replace_personal_data(
    documents: DataFrame,
    key: str,
    *,
    given_names: NamePools = GIVEN_NAMES,
    output: str = "entities",
) -> DataFrame:
    """Replace the PII in the full ``text`` and add an ``output`` column with the surrogates' spans in the new text.

    Detects email and IP addresses, phone, card, account and social security numbers, keys and passwords of any
    length, and the names described in the ``names`` module. Parts of a detected name are replaced throughout the
    document. Each span has ``start`` (a zero-based code point offset), ``length`` and ``kind``. Surrogates are
    deterministic for a given ``key`` and corpus; keep the key secret.

    Texts without PII, including null and empty ones, are unchanged and have no spans. All rows are returned,
    including duplicates, and empty input yields empty output. Other columns are passed through, except that an
    existing ``output`` column is overwritten.
    """
    name_mapping = _build_given_name_mapping(given_names, key)
    person_pattern = names.build_person_pattern(
        [name for pool in given_names.values() for name in pool]
    )
    rows = documents.select(F.struct("*").alias("document"))
    has_pii = F.col("document.text").rlike(
        f"{WORD_START}(?:{_IDENTIFIER_PATTERN}|{person_pattern}|{HAN_NAME})"
    )

    pii_docs = materialize(_split_at_mentions(rows.where(has_pii), person_pattern))
    mentions = _explode_mentions(pii_docs, name_mapping)
    entities = (
        mentions.where("kind IS NOT NULL")
        .groupBy(_ENTITY_KEYS)
        .agg(F.min("gender").alias("gender"))
    )
    surrogates = _assign_surrogates(entities, key, name_mapping, given_names)
    joined = pii_docs.join(
        _collect_replacements(lookup_join(mentions, surrogates, _ENTITY_KEYS, "left")),
        "row",
        "left",
    )
    replacements = F.coalesce("replacements", F.array())
    no_spans = F.array().cast(_SPANS_SCHEMA)
    text = F.array_join(
        F.zip_with("gaps", replacements, lambda gap, new: F.concat_ws("", gap, new)), ""
    )

    replaced = (
        F.col("document")
        .withField("text", text)
        .withField(output, F.coalesce("spans", no_spans))
    )
    unchanged = rows.where(~F.coalesce(has_pii, F.lit(False))).select(
        F.col("document").withField(output, no_spans)
    )
    return joined.select(replaced.alias("row")).union(unchanged).select("row.*")


def _build_given_name_mapping(pools: NamePools, key: str) -> dict[str, str]:
    """Map each lowercased name to the next name in its pool, cycling in HMAC order under ``key``."""
    name_mapping: dict[str, str] = {}
    for group, pool in pools.items():
        cycle = sorted(
            set(map(str.lower, pool)),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(cycle) < 2 or name_mapping.keys() & cycle:
            raise ValueError(
                f"The given names of {group} must be two or more, and in no other group."
            )
        name_mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return name_mapping


def _split_at_mentions(rows: DataFrame, person_pattern: str) -> DataFrame:
    """Add a row ID and replace each text with its ``mentions``, the ``gaps`` around them and its ``first_names``."""
    text = F.col("document.text")
    people = F.col("people")
    cased, han = (
        F.regexp_extract_all(text, F.lit(regex), 0)
        for regex in (WORD_START + person_pattern, HAN_NAME)
    )
    with_people = with_column_no_pushdown(rows, "people", F.array_join(cased, "\n"))
    han_names = F.filter(F.array_distinct(han), lambda name: F.length(name) > 1)
    pattern = F.concat(
        F.lit(rf"{WORD_START}(?:{_IDENTIFIER_PATTERN}|(?=\p{{Lu}})(?=(?iu:"),
        F.array_join(F.array_append(names.extract_name_parts(people), "(?!)"), "|"),
        F.lit(rf")(?!\p{{LC}})){NAME_PART}|"),
        F.array_join(F.array_prepend(han_names, HAN_NAME), "|"),
        F.lit(")"),
    )
    return with_column_no_pushdown(with_people, "pattern", pattern).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("document").withField("text", F.lit("")).alias("document"),
        F.regexp_extract_all(text, F.col("pattern"), 0).alias("mentions"),
        F.split(text, F.col("pattern")).alias("gaps"),
        names.extract_first_names(people).alias("first_names"),
    )


def _dispatch_by_entity_type(
    build_expr: Callable[[EntityType], Column], name_expr: Column
) -> Column:
    branches = [
        F.when(F.col("kind") == kind, build_expr(spec))
        for kind, spec in _PATTERN_ENTITY_TYPES.items()
    ]
    return F.coalesce(*branches, name_expr)


def _is_known_given_name(name: Column, name_mapping: Mapping[str, str]) -> Column:
    return name.rlike(rf"^{names.build_alternation(name_mapping)}\z")


def _explode_mentions(
    pii_docs: DataFrame, name_mapping: Mapping[str, str]
) -> DataFrame:
    """Return one row per mention with its entity and preceding gap length. False positives have a null ``kind``."""
    mention = F.col("mention")

    def is_first_name(gender: str) -> Column:
        return F.array_contains(f"first_names.{gender}", F.lower(mention))

    is_given = _is_known_given_name(F.lower(mention), name_mapping) | is_first_name(
        "any"
    )
    kind = F.coalesce(
        *[
            F.when(mention.rlike(rf"^(?:{spec.pattern})\z"), name)
            for name, spec in _PATTERN_ENTITY_TYPES.items()
        ],
        F.when(
            mention.rlike(rf"^{NAME_PART}\z"),
            F.when(is_given, "given_name").otherwise("surname"),
        ),
        # Only secrets are matched by their surrounding context, so any remaining mention is a secret.
        F.lit("secret"),
    )
    mention_structs = F.transform(
        "mentions",
        lambda match, i: F.struct(
            i.alias("place"),
            match.alias("mention"),
            F.length(F.col("gaps")[i]).alias("gap"),
        ),
    )
    entity_cols = {
        "kind": F.when(
            _dispatch_by_entity_type(lambda spec: spec.confirm(mention), F.lit(True)),
            F.col("kind"),
        ),
        "value": _dispatch_by_entity_type(
            lambda spec: spec.canonical(mention), F.lower(mention)
        ),
        "gender": F.when(is_first_name("female"), "female").when(
            is_first_name("male"), "male"
        ),
    }
    return with_column_no_pushdown(
        pii_docs.select("row", "first_names", F.inline(mention_structs)), "kind", kind
    ).withColumns(entity_cols)


def _assign_surrogates(
    entities: DataFrame, key: str, name_mapping: Mapping[str, str], pools: NamePools
) -> DataFrame:
    """Assign each entity a ``surrogate`` that does not collide with another value or surrogate of the same kind."""
    entities = materialize(entities)
    value = F.col("value")
    is_given = F.col("kind") == "given_name"
    draw = RandomDraw(
        key,
        F.col("seed"),
        F.greatest(F.col("attempt") - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1, F.lit(0)),
    )
    given_name = F.when(
        is_given, names.generate_given_name(value, F.col("gender"), draw, pools)
    )
    new_name = F.coalesce(given_name, names.generate_surname(value, draw))
    candidate = _dispatch_by_entity_type(
        lambda spec: spec.invent(value, draw), new_name
    )
    name_lookup = F.str_to_map(F.lit(",".join(map(":".join, name_mapping.items()))))

    is_mapped = is_given & _is_known_given_name(value, name_mapping)
    assigned = entities.where(is_mapped).select(
        *_ENTITY_KEYS, name_lookup[value].alias("surrogate")
    )
    pending, attempts = entities.where(~is_mapped), []
    for attempt in count():
        if pending.isEmpty():
            break
        seed = keyed_seed(key, F.col("kind"), value, F.lit(str(attempt)))
        seeded = with_column_no_pushdown(
            pending.withColumn("attempt", F.lit(attempt)), "seed", seed
        )
        candidates = materialize(
            seeded.select(*entities.columns, "seed", candidate.alias("surrogate"))
        )
        reserved = entities.selectExpr("value AS surrogate", "kind").union(
            assigned.select("surrogate", "kind")
        )
        attempts.append(
            materialize(_resolve_collisions(candidates, reserved, name_mapping))
        )
        release(candidates)
        assigned = assigned.union(
            attempts[-1].where("surrogate IS NOT NULL").select(assigned.columns)
        )
        pending = attempts[-1].where("surrogate IS NULL").select(entities.columns)
    surrogates = materialize(assigned)
    release(entities, *attempts)
    return surrogates


def _resolve_collisions(
    candidates: DataFrame, reserved: DataFrame, name_mapping: Mapping[str, str]
) -> DataFrame:
    """Null out ``reserved`` surrogates. If several entities share a candidate, the one with the lowest seed keeps it."""
    claims = candidates.select("surrogate", "kind", "seed").union(
        reserved.withColumn("seed", F.lit(""))
    )
    claim_counts = claims.groupBy("surrogate", "kind").agg(
        F.min("seed").alias("winner"), F.count("*").alias("claims")
    )
    joined = lookup_join(
        candidates, claim_counts.where("claims > 1"), ["surrogate", "kind"], "left"
    )
    is_ambiguous = (F.col("kind") == "surname") & _is_known_given_name(
        F.col("surrogate"), name_mapping
    )
    is_accepted = F.expr("winner IS NULL OR winner = seed") & ~is_ambiguous
    return joined.select(
        *_ENTITY_KEYS,
        "gender",
        F.when(is_accepted, F.col("surrogate")).alias("surrogate"),
    )


def _collect_replacements(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions into each document's ordered ``replacements`` and their ``spans``."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    formatted = _dispatch_by_entity_type(
        lambda spec: spec.render(mention, surrogate),
        names.render_name(mention, surrogate),
    )
    rendered = mentions.select(
        "row", "place", "gap", "kind", F.coalesce(formatted, mention).alias("written")
    )
    length = F.length("written")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row").orderBy("place"))
    span = F.struct((end - length).alias("start"), length.alias("length"), "kind")
    sorted_mentions = F.sort_array(F.collect_list(F.struct("span", "written"))).alias(
        "found"
    )
    by_document = rendered.withColumn("span", span).groupBy("row").agg(sorted_mentions)
    spans = "filter(found.span, span -> span.kind IS NOT NULL) AS spans"
    return by_document.selectExpr("row", "found.written AS replacements", spans)
