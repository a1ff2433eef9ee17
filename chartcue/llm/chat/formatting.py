"""Assemble normalized turns into training examples and audit them by parsing them back."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.llm.chat.layouts import LAYOUTS, Layout, normalize_turns
from chartcue.llm.chat.template import parse, render, unescape
from chartcue.llm.runtime import (
    Batches,
    left_join_lookup,
    rows_to_batches,
    composite_key,
    iter_chunks,
    map_batches,
    iter_rows,
    materialize,
)

_SECTION_TURNS = 4096
_PART_CHARACTERS = 1 << 22

_EXAMPLE_SCHEMA = (
    "conv_id long, section long, part long, formatted string, "
    "loss_spans array<struct<start long, end long>>"
)
_EXAMPLE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "section", "part"], pa.int64())
    | {
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_AUDIT_ARROW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _assemble_example_batches(part_characters: int, batches: Batches) -> Batches:
    def iter_examples() -> Iterator[tuple]:
        for section_key, rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            turns = (row[2:] for row in rows)
            parts = iter_chunks(
                turns, lambda turn: len(turn[0]) + len(turn[1]) + 16, part_characters
            )
            for part_index, part in enumerate(parts):
                yield *section_key, part_index, *render(part)

    return rows_to_batches(
        iter_examples(), _EXAMPLE_ARROW_SCHEMA, lambda example: len(example[3])
    )


def _conversation_key() -> Column:
    return composite_key(F.col("conv_id").cast("long")).alias("conversation")


def _find_oversized_conversations(df: DataFrame, max_rows: int) -> DataFrame:
    """Return each `conversation` whose row `count` exceeds `max_rows`, reading only the IDs."""
    return materialize(
        df.groupBy(_conversation_key()).count().filter(F.col("count") > max_rows)
    )


def _cast_turn_columns(turns: DataFrame) -> DataFrame:
    numeric_cols = (F.col(name).cast("long") for name in ("conv_id", "turn", "step"))
    string_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select(*numeric_cols, *string_cols)


def _build_examples(
    turns: DataFrame, oversized_df: DataFrame, section_turns: int, part_characters: int
) -> DataFrame:
    section = F.call_function("div", F.col("turn"), F.lit(section_turns))
    turn_order = F.asc_nulls_last("turn"), "step", "role", "text"
    sorted_turns = (
        left_join_lookup(turns, _conversation_key(), oversized_df)
        .withColumn("section", F.when(F.isnull("count"), 0).otherwise(section))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *turn_order)
        .select("conv_id", "section", "role", "text")
    )
    return map_batches(
        sorted_turns,
        partial(_assemble_example_batches, part_characters),
        _EXAMPLE_SCHEMA,
    )


def format_conversations(
    turns: DataFrame,
    section_turns: int = _SECTION_TURNS,
    part_characters: int = _PART_CHARACTERS,
) -> DataFrame:
    """Format each conversation as a training example.

    The output columns are `conv_id`, `section`, `part`, `formatted` and `loss_spans`.

    Only oversized conversations span multiple rows, ordered by section and part. A conversation
    with more than `section_turns` turns is split into sections of that many turn numbers, which are
    distributed across tasks. Within a section, a new part starts at the first turn after
    `part_characters` characters. A turn's text is never split.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are preserved. Turns with a null `conv_id` form one conversation.

    Args:
        turns: The output of `normalize_turns`. Extra columns are ignored.
    """
    turns = materialize(_cast_turn_columns(turns))
    return _build_examples(
        turns,
        _find_oversized_conversations(turns, section_turns),
        section_turns,
        part_characters,
    )


def format_records(
    records: DataFrame,
    section_turns: int = _SECTION_TURNS,
    part_characters: int = _PART_CHARACTERS,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Combine `normalize_turns` and `format_conversations` without materializing the turns.

    Here a conversation is oversized if it has more than `section_turns` records, which is
    determined from the IDs before parsing. Nulls, ties and duplicates are handled as in those two
    functions.
    """
    turns = _cast_turn_columns(normalize_turns(records, layouts))
    return _build_examples(
        turns,
        _find_oversized_conversations(records, section_turns),
        section_turns,
        part_characters,
    )


def _audit_batches(batches: Batches) -> Batches:
    def iter_audit_rows() -> Iterator[tuple]:
        for conv_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, formatted, spans in rows:
                turns = parse(formatted)
                loss_text = "".join(
                    unescape(formatted[span["start"] : span["end"]]) for span in spans
                )
                turns_hasher.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hasher.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(formatted)
            turns_sha256 = turns_hasher.hexdigest()
            loss_sha256 = loss_hasher.hexdigest()
            yield conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars

    return rows_to_batches(iter_audit_rows(), _AUDIT_ARROW_SCHEMA)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation from only the formatted text and loss mask.

    Returns `n_turns`; `turns_sha256` over all roles and texts, each followed by a newline;
    `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; and `formatted_chars`.

    Pass materialized examples, since they are read more than once. Single-row conversations are
    audited without repartitioning. Digests are order-dependent, so multi-row conversations are
    repartitioned by ID, sorted and streamed one part at a time.
    """
    multipart_keys = _find_oversized_conversations(examples, 1)
    keyed_df = examples.select(_conversation_key(), *_EXAMPLE_ARROW_SCHEMA.names)
    single_part_df, multipart_df = (
        keyed_df.join(multipart_keys, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    sorted_parts = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )

    def run_audit(df: DataFrame) -> DataFrame:
        return map_batches(
            df.select("conv_id", "formatted", "loss_spans"),
            _audit_batches,
            _AUDIT_SCHEMA,
        )

    return run_audit(single_part_df).union(run_audit(sorted_parts))
