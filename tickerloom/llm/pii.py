"""Find personal data by format, and more of it by bootstrapped context, in built-in functions only.

Identifiers that pass a format check are seeds. The words around any identifier-like string form
its patterns, which gives a graph between patterns and instances. Each pass scores the patterns by
the instances they hold, and lets the trusted ones vouch for instances that no format describes.
Those support further patterns in the next pass (after Agichtein and Gravano, "Snowball", 2000).
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.corpus import text_or_empty
from tickerloom.llm.spans import (
    Detector,
    bind_once,
    detect_spans,
    sort_spans,
    find_matches,
    span,
)
from tickerloom.operators.keyed import first_per_key
from tickerloom.operators.skew import salted_left_join
from tickerloom.storage.scratch import materialize


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            digit = F.ascii(substring(digits, -place, 1)) - ord("0")
            doubled = 2 * digit - 9 * (digit > 4).cast("int")
            return total + when(place % 2 == 0, doubled).otherwise(digit)

        total = aggregate(sequence(lit(1), length(digits)), lit(0), add)
        return when(length(digits).between(14, 19), total % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# Look-behinds and possessive repeats change no match here. They keep the search linear and off the
# stack on very long runs of letters or digits.
FORMAT_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        string.digits,
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, string.digits),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, "+"),
)
FORMAT_KINDS = tuple(detector.kind for detector in FORMAT_DETECTORS)
LEARNED_PREFIX = "context_"

# Anything like an identifier: groups of digits, or a token with a digit, an @ or an underscore.
_MENTION_DETECTOR = Detector(
    "mention",
    r"(?<![\w.%+@/-])(?:[+(]?[0-9][\x20().0-9-]{4,}[0-9](?![\w@])"
    r"|(?=[A-Za-z.%+/-]*+[0-9@_])[\w.%+@/-]{5,}[A-Za-z0-9])",
    clues=string.digits + "@_",
)
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """How patterns earn trust.

    A pattern's confidence in a kind is the summed confidence of its instances of that kind, over
    all its instances plus `prior`. An unlabelled instance counts `unknown_weight` there. Instances
    count once however often they are copied. Passes end early once one discovers nothing new.
    """

    min_confidence: float = 0.7
    prior: float = 3.0
    unknown_weight: float = 0.5
    passes: int = 3


def find_pii(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Per row: `doc_id` and its `spans`, ordered by start and then by kind.

    Formats give the kinds email, ip, card and phone. A discovered identifier is marked wherever it
    is mentioned, with a kind such as `context_phone`. Null and empty texts have no spans. Every row
    gets its own spans, whatever its id. Other columns are ignored, and an empty table gives an
    empty result.
    """
    text = text_or_empty()
    scanned = materialize(
        docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            detect_spans(text, FORMAT_DETECTORS).alias("formatted"),
            transform(find_matches(text, _MENTION_DETECTOR), _annotate_mention).alias(
                "mentions"
            ),
        )
    )
    mentions = scanned.select("row", inline("mentions"))
    unseen = mentions.filter(isnull("seed_kind")).select(
        "row", "start", "end", "instance"
    )
    discovered = discover_identifiers(mentions, bootstrap)
    marked = salted_left_join(unseen, discovered, "instance", ["row"]).dropna(
        subset="kind"
    )
    learned = span(concat(lit(LEARNED_PREFIX), "kind"), col("start"), col("end"))
    per_row = marked.groupBy("row").agg(collect_list(learned).alias("learned"))
    spans = concat("formatted", coalesce("learned", array()))
    kinds = [*FORMAT_KINDS, *(LEARNED_PREFIX + kind for kind in FORMAT_KINDS)]
    return scanned.join(per_row, "row", "left").select(
        "doc_id", sort_spans(spans, kinds).alias("spans")
    )


def discover_identifiers(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Each `instance` that is no seed but that trusted patterns vouch for: `kind`, `confidence`."""
    pattern = explode("patterns").alias("pattern")
    edges = materialize(mentions.select("instance", "seed_kind", pattern).distinct())
    labels = {"kind": col("seed_kind"), "confidence": lit(1.0)}
    seeds = edges.dropna(subset="seed_kind").withColumns(labels)
    others = edges.filter(isnull("seed_kind"))
    found = seeds.select("instance", *labels).limit(0)
    count = 0
    for _ in range(bootstrap.passes):
        labelled = seeds.unionByName(
            salted_left_join(others, found, "instance", ["pattern"])
        )
        vouched = salted_left_join(
            others,
            select_trusted_patterns(labelled, bootstrap),
            "pattern",
            ["instance"],
        )
        any_is_right = F.round(1 - product(1 - col("confidence")), 9).alias(
            "confidence"
        )
        scores = (
            vouched.dropna(subset="kind").groupBy("instance", "kind").agg(any_is_right)
        )
        found = materialize(
            first_per_key(scores, ["instance"], [desc("confidence"), "kind"])
        )
        if count == (count := found.count()):
            break
    return found


def select_trusted_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Each `pattern` that is confident enough of a `kind`, from edges labelled with theirs."""
    weight = when(isnull("kind"), bootstrap.unknown_weight).otherwise(1.0)
    kinds = edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), F.sum(weight).alias("weight")
    )
    evidence = F.sum("weight").over(Window.partitionBy("pattern")) + bootstrap.prior
    confidence = F.round(try_divide(col("support"), evidence), 9).alias("confidence")
    scored = kinds.select("pattern", "kind", confidence)
    trusted = scored.filter(col("confidence") >= bootstrap.min_confidence)
    return first_per_key(trusted, ["pattern"], [desc("confidence"), "kind"])


def _annotate_mention(hit: Column) -> Column:
    """A mention with its patterns, and its kind if it is a seed."""
    kinds = (
        when(
            hit.value.rlike(rf"^(?:{form.pattern})$") & form.accepts(hit.value),
            form.kind,
        )
        for form in FORMAT_DETECTORS
    )
    before = _words(right(hit.before, lit(_CONTEXT_CHARS)))
    after = _words(left(hit.after, lit(_CONTEXT_CHARS)))
    context = struct(reverse(before).alias("before"), after.alias("after"))
    return struct(
        hit.start.alias("start"),
        hit.end.alias("end"),
        xxhash64(hit.value).alias("instance"),
        coalesce(*kinds).alias("seed_kind"),
        bind_once(context, _extract_context_patterns).alias("patterns"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _extract_context_patterns(context: Column) -> Column:
    """The two words before, the words on both sides and the two words after, where there are."""
    before, after = (
        [get(side, at) for at in (0, 1)] for side in (context.before, context.after)
    )
    line = (before[1], before[0], lit("_"), after[0], after[1])
    space = lit(" ")
    triples = (
        concat(a, space, b, space, c) for a, b, c in zip(line, line[1:], line[2:])
    )
    return array_compact(array(*triples))
