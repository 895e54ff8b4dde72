"""Per-file PyYAML helpers that run on executors. All scalars are parsed as strings."""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator

import yaml

_ITEM_START = re.compile(rb"^(?=-\s|-\Z)", re.MULTILINE)
_MAPPING_ITEM = re.compile(rb"- +(?:\{|\w+:\s)")
_COMMENTS = rb"(?:(?:#[^\r\n]*)?\r?\n)*"
_PREAMBLE = re.compile(_COMMENTS + rb"(?:---\r?\n" + _COMMENTS + rb")?")
# An alias, document marker or directive means list items may not be parseable independently.
_ALIAS_OR_DOCUMENT_MARKER = re.compile(rb"\*[\w-]|\n(?:---|\.\.\.|%)")
_NONSTANDARD_LINE_BREAK = re.compile(rb"\r(?!\n)|\xc2\x85|\xe2\x80[\xa8\xa9]")


class RejectedFileError(Exception):
    """Raised with a reason code and a message when a file cannot be parsed into records."""


class _Mapping(list):
    """A YAML mapping stored as alternating keys and values, preserving order and duplicate keys."""


def read_records(content: bytes) -> list[list[tuple[str, str | None]]]:
    """Parse a file into records, each a list of (scalar key, value). Nested values become None."""
    try:
        documents = _parse_documents(content)
    except (yaml.YAMLError, UnicodeError) as error:
        raise RejectedFileError("syntax", " ".join(str(error).split())) from error
    if len(documents) > 1:
        raise RejectedFileError(
            "syntax", f"expected one document, found {len(documents)}"
        )
    if not documents:
        raise RejectedFileError("structure", "the file holds no document")
    records = documents if isinstance(documents[0], (_Mapping, str)) else documents[0]
    if not all(isinstance(record, _Mapping) for record in records):
        raise RejectedFileError(
            "structure", "the root is neither a mapping nor a list of mappings"
        )
    return [
        [
            (key, value if isinstance(value, str) else None)
            for key, value in zip(record[::2], record[1::2])
            if isinstance(key, str)
        ]
        for record in records
    ]


def split_file(content: bytes, chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split a large list of records into (record offset, chunk) pairs for parallel decoding.

    Only valid lists of self-contained mappings are split. Other files are yielded as one chunk.
    """
    items = (
        _split_independent_items(content.removeprefix(BOM_UTF8))
        if len(content) > chunk_bytes
        else []
    )
    if not items:
        yield 0, content
        return
    items_per_chunk = max(len(items) * chunk_bytes // len(content), 1)
    for offset in range(0, len(items), items_per_chunk):
        yield offset, b"".join(items[offset : offset + items_per_chunk])


def _split_independent_items(content: bytes) -> list[bytes]:
    preamble, *items = _ITEM_START.split(content)
    is_splittable = (
        _PREAMBLE.fullmatch(preamble)
        and not _NONSTANDARD_LINE_BREAK.search(content)
        and not _ALIAS_OR_DOCUMENT_MARKER.search(content, len(preamble))
        and all(map(_MAPPING_ITEM.match, items))
    )
    if not is_splittable:
        return []
    try:
        # Parse items as separate documents with the fast C parser; a split inside a value fails.
        yaml.CBaseLoader(preamble + b"---\n".join(items)).raw_parse()
    except yaml.YAMLError:
        return []
    return items


def _parse_documents(content: bytes) -> list:
    """Build nested lists from YAML parser events.

    Unlike `yaml.load`, this preserves duplicate keys in order, cannot overflow the stack, and is
    about three times as fast.
    """
    current, parents, anchors = [], [], {}
    # A bracket closes at most two flow collections, as in [a: b]. Parse time is quadratic in their
    # nesting depth, so fail fast when the file has too few brackets to close them all.
    flow_depth = 0
    max_flow_depth = 2 * (content.count(b"]") + content.count(b"}"))
    for event in yaml.parse(content, yaml.CBaseLoader):
        event_type = type(event)
        if event_type is yaml.ScalarEvent:
            anchors[event.anchor] = event.value
            current.append(event.value)
        elif (
            event_type is yaml.MappingStartEvent
            or event_type is yaml.SequenceStartEvent
        ):
            flow_depth += bool(flow_depth or event.flow_style)
            if flow_depth > max_flow_depth:
                raise yaml.YAMLError(
                    f"the bracket on line {event.start_mark.line + 1} stays open"
                )
            anchors[event.anchor] = child = (
                _Mapping() if event_type is yaml.MappingStartEvent else []
            )
            current.append(child)
            parents.append(current)
            current = child
        elif event_type is yaml.MappingEndEvent or event_type is yaml.SequenceEndEvent:
            current = parents.pop()
            flow_depth -= bool(flow_depth)
        elif event_type is yaml.AliasEvent:
            if event.anchor not in anchors:
                raise yaml.YAMLError(f"undefined alias {event.anchor!r}")
            current.append(anchors[event.anchor])
    return current
