"""Normalize chat records of different layouts into turns using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths, such as `messages[].content`. A corpus
has few distinct fingerprints, so each task caches the matching layout per fingerprint.
Layouts are declarative: to support a new one, define a `Layout` and add it to `LAYOUTS`.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.llm.blocks import iter_slices
from chartcue.llm.runtime import with_computed_columns

_TURNS_ARROW_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_FINGERPRINT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class TurnSpec:
    """Field paths for extracting a turn. A dot accesses a nested field and `[]` expands a list.

    Attributes:
        text: Paths whose non-empty values are joined with blank lines to form the text.
        role: A fixed role for the turn. The turn is skipped if it is `optional` and has no text.
        role_path: Path to the role, used when no fixed role is set.
        each: Path to objects that each represent one turn. Other paths are then relative to it.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """A record layout, defined by its required field paths, turn specs and role aliases."""

    name: str
    paths: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)
_CONTENT_PATHS = ("content", "content[].text", "content.parts[]")
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _make_qa_layout(question_paths: tuple[str, ...], answer_path: str) -> Layout:
    turns = (
        _SYSTEM_TURN,
        TurnSpec(question_paths, "user"),
        TurnSpec((answer_path,), "assistant"),
    )
    return Layout(
        f"{question_paths[0]}_{answer_path}", (question_paths[0], answer_path), turns
    )


# Layouts of common public datasets. A record matches the first one whose paths are all present.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (_SYSTEM_TURN, TurnSpec(_CONTENT_PATHS, role_path="role", each="messages[]")),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations[]")),
        _ROLE_ALIASES,
    ),
    Layout(
        "parts",
        ("contents[].role",),
        (
            _SYSTEM_TURN,
            TurnSpec(("parts[].text",), role_path="role", each="contents[]"),
        ),
        _ROLE_ALIASES,
    ),
    _make_qa_layout(("instruction", "input"), "output"),
    _make_qa_layout(("instruction", "context"), "response"),
    _make_qa_layout(("prompt",), "completion"),
    _make_qa_layout(("prompt",), "response"),
    _make_qa_layout(("question",), "answer"),
    _make_qa_layout(("question",), "response"),
    Layout(
        "nested_turn",
        ("message.author.role",),
        (TurnSpec(_CONTENT_PATHS, role_path="author.role", each="message"),),
    ),
    Layout(
        "speaker_turn",
        ("from", "value"),
        (TurnSpec(("value",), role_path="from"),),
        _ROLE_ALIASES,
    ),
    Layout("turn", ("role",), (TurnSpec(("text", *_CONTENT_PATHS), role_path="role"),)),
)


def field_paths(record: Any) -> set[str]:
    """Return the paths of all fields at any depth, ignoring field order and values."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        paths.add(path)
        if isinstance(value, dict):
            stack += (
                (f"{path}.{key}" if path else key, item) for key, item in value.items()
            )
        elif isinstance(value, list):
            stack += ((f"{path}[]", item) for item in value)
    return paths - {""}


def fingerprint(paths: set[str]) -> str:
    """Return a short hex digest of a set of field paths."""
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


def _extract_values(record: Any, path: str) -> list:
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_text(record: Any, paths: Sequence[str]) -> str:
    values = [value for path in paths for value in _extract_values(record, path)]
    scalars = [
        value
        for value in values
        if isinstance(value, str | int | float) and value != ""
    ]
    text = "\n\n".join(
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return text.encode(errors="replace").decode()


def read_turns(record: Any, layout: Layout) -> Iterator[tuple[str, str]]:
    """Yield `(role, text)` for each turn. Missing or null values become empty strings."""
    for spec in layout.turns:
        for raw_turn in _extract_values(record, spec.each):
            role = spec.role or _extract_text(raw_turn, [spec.role_path])
            text = _extract_text(raw_turn, spec.text)
            if text or not spec.optional:
                yield layout.roles.get(role, role), text


def _try_parse_json(text: str | None) -> Any:
    try:
        return json.loads(text or "null")
    except (ValueError, RecursionError):
        return None


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each row's JSON `record` and add `fingerprint`, `layout` name and `turns` columns.

    Null, malformed and unrecognized records are kept with a null layout and null turns. Count them
    by fingerprint to identify missing layouts. This does not trigger a shuffle.
    """

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        layout_cache: dict[str, Layout | None] = {}

        def parse_record(text: str | None) -> tuple:
            record = _try_parse_json(text)
            paths = field_paths(record)
            if (key := fingerprint(paths)) not in layout_cache:
                if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                    layout_cache.clear()
                layout_cache[key] = next(
                    (
                        candidate
                        for candidate in layouts
                        if paths.issuperset(candidate.paths)
                    ),
                    None,
                )
            if (layout := layout_cache[key]) is None:
                return key, None, None
            return key, layout.name, list(read_turns(record, layout))

        for texts in batches:
            for row_slice in iter_slices(texts, 1 << 21):
                keys, names, turns = zip(
                    *map(parse_record, texts[row_slice].to_pylist())
                )
                yield {
                    "fingerprint": pa.array(keys),
                    "layout": pa.array(names, pa.string()),
                    "turns": pa.array(turns, _TURNS_ARROW_TYPE),
                }

    schema = "fingerprint string, layout string, turns array<struct<role string, text string>>"
    return with_computed_columns(
        records, parse_batches, schema, F.col("record").cast("string")
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn with `conv_id`, `turn`, `step`, `role` and `text`.

    A record holds all or part of a conversation; `step` is the turn's index within the record.

    Args:
        records: Rows with `conv_id`, a `turn` number that orders the conversation's records, and
            the JSON `record`. An unknown layout fails the job to prevent silent data loss; use
            `detect_layouts` to filter such records out first. Null records produce no turns.
    """
    non_null_df = records.select("conv_id", "turn", "record").filter(
        F.isnotnull("record")
    )
    parsed_df = detect_layouts(non_null_df, layouts)
    layout_error = F.raise_error(
        F.concat(F.lit("no layout fits the fingerprint "), "fingerprint")
    )
    exploded_df = parsed_df.select(
        "conv_id", "turn", F.posexplode(F.coalesce("turns", layout_error))
    )
    return exploded_df.select(
        "conv_id", "turn", F.col("pos").alias("step"), "col.role", "col.text"
    )


def as_records(df: DataFrame) -> DataFrame:
    """Serialize all columns except `conv_id` and `turn` into a JSON `record` column."""
    fields = F.struct("*").dropFields("conv_id", "turn")
    record = F.to_json(fields, {"ignoreNullFields": "false"})
    return df.select("conv_id", "turn", record.alias("record"))
