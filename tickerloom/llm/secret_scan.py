"""Find credentials, and link the parts of multipart ones, in built-in functions only.

Assignments, access keys and long hexadecimal strings are reported wherever they stand. A user
name, a random-looking string or a service address is too weak for that. It is reported only when
an interval join finds a complementary part nearby in the same paragraph: a secret for an identifier
or endpoint, and an identifier or endpoint for a secret.
"""

from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    length,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from tickerloom.llm.corpus import text_or_empty
from tickerloom.llm.spans import (
    Detector,
    bind_once,
    detect_spans,
    sort_spans,
    running_sums,
    span,
)
from tickerloom.storage.scratch import materialize

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_PATTERN = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]++)"
_SERVICE_SCHEMES = (
    r"postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|s3"
)
_SERVICE_HOSTS = "api|auth|login|vault|s3|sts"
_ADDRESS_PATTERN = r"""[^\s"'<>,;]++"""


def _assigns_long_value(assignment: Column) -> Column:
    return length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 1)) >= 6


def _has_mixed_case_and_digit(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


STRONG_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, _assigns_long_value, clues=":="),
    Detector("access", "AKIA[A-Z0-9]{16,}+", clues=["AKIA"]),
    Detector("hex", "[0-9a-f]{24,}+"),
)
WEAK_DETECTORS = (
    Detector(
        "identifier",
        rf"(?<![A-Za-z])(?:(?i:user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_OPERATOR}"
        r"[A-Za-z0-9_.@-]{3,}+|ASIA[A-Z0-9]{16,}+)",
        clues=[":", "=", "ASIA"],
    ),
    Detector(
        "candidate",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}",
        _has_mixed_case_and_digit,
        digits,
    ),
    Detector(
        "endpoint",
        rf"(?<![A-Za-z])(?i:(?:{_SERVICE_SCHEMES})://|https?://(?:{_SERVICE_HOSTS})[.-]"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}){_ADDRESS_PATTERN}",
        clues=":=",
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)
WEAK_KINDS = tuple(detector.kind for detector in WEAK_DETECTORS)

_SECRET_KINDS = ("assign", "hex", "candidate")
_PARAGRAPH_BREAK = Detector("break", r"\n[\x20\t\r]*+\n")


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Per row: `doc_id` and its `spans`, ordered by start and then by kind as listed above.

    A weak part links to a complementary part if it starts within `reach` characters of it, with no
    blank line between them; one that overlaps a strong span is left to that span. Null and empty
    texts have no spans. Every row is scanned on its own, whatever its id. Other columns are
    ignored, and an empty table gives an empty result.
    """
    text = text_or_empty()
    found = docs.select(
        "doc_id",
        "text",
        detect_spans(text, STRONG_DETECTORS).alias("strong"),
        detect_spans(text, WEAK_DETECTORS).alias("weak"),
    )
    parts = when(
        size("weak") > 0, _with_paragraph_index(concat("strong", "weak"), text)
    )
    row = monotonically_increasing_id()
    scanned = materialize(
        found.select("doc_id", "strong", parts.alias("parts"), row.alias("row"))
    )
    linked = _find_linked_matches(scanned.select("row", inline("parts")), reach)
    spans = concat("strong", coalesce("linked", array()))
    return scanned.join(linked, "row", "left").select(
        "doc_id", sort_spans(spans, STRONG_KINDS + WEAK_KINDS).alias("spans")
    )


def _with_paragraph_index(parts: Column, text: Column) -> Column:
    """The parts, each with its `scope`: the number of paragraph breaks before it."""

    def numbered(marks: Column) -> Column:
        scopes = running_sums(
            transform(marks, lambda mark: (mark.kind == "break").cast("int"))
        )
        return zip_with(
            marks, scopes, lambda mark, scope: mark.withField("scope", scope)
        )

    marks = sort_spans(concat(parts, detect_spans(text, [_PARAGRAPH_BREAK])), ["break"])
    return F.filter(bind_once(marks, numbered), lambda mark: mark.kind != "break")


def _find_linked_matches(parts: DataFrame, reach: int) -> DataFrame:
    """Per row, the weak parts that have a complement.

    The interval join runs on bins of `reach` characters, so a part meets a bounded number of others
    however long its paragraph is.
    """
    kind, start, end, other = map(col, ("kind", "start", "end", "other"))
    weak = parts.filter(kind.isin(*WEAK_KINDS)).withColumn("bin", floor(start / reach))
    bins = sequence(floor(start / reach) - 1, floor(end / reach) + 1)
    around = parts.select(
        "row",
        "scope",
        span(kind, start, end).alias("other"),
        explode(bins).alias("bin"),
    )
    near = weak.join(around, ["row", "scope", "bin"])
    near = near.filter(start.between(other.start - reach, other.end + reach))
    overlaps = (start < other.end) & (other.start < end)
    complements = (
        kind.isin(*_SECRET_KINDS) != other.kind.isin(*_SECRET_KINDS)
    ) & ~overlaps
    reported = bool_or(complements) & ~bool_or(
        overlaps & other.kind.isin(*STRONG_KINDS)
    )
    verdicts = near.groupBy("row", "kind", "start", "end").agg(
        reported.alias("reported")
    )
    spans = collect_list(span(kind, start, end)).alias("linked")
    return verdicts.filter("reported").groupBy("row").agg(spans)
