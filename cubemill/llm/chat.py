"""Render conversations as training text with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    left,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cubemill.llm.corpus import stage, stage_with_ordinal, text_or_empty
from cubemill.llm.tasks import split_batches
from cubemill.llm.templates import CompiledTemplate, Output, compile_template
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.running import running_sum

CHATML = (
    "{% for message in messages %}"
    "<|im_start|>{{ message.role }}\n"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.content }}{% endgeneration %}"
    "{% else %}{{ message.content }}{% endif %}"
    "<|im_end|>\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
)
CHATML_CONTROLS = ("<|im_start|>", "<|im_end|>")
_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1000


class Escaper:
    """Reversibly escapes text so that it cannot inject control strings.

    Backslashes are doubled. The empty escape ``\\&`` is inserted after the first character of every
    control string (case-insensitive) and of any control string prefix at the end of the text. In
    roles, newlines are also escaped as ``\\/``.
    """

    def __init__(self, controls: Sequence[str]):
        if any(
            len(control) < 2 or re.search(r"\\|^[&/]", control) for control in controls
        ):
            raise ValueError(
                r"control strings need two characters, no \ and no leading & or /"
            )
        patterns = [
            re.escape(control[0]) + f"(?={re.escape(control[1:length])}{anchor})"
            for control in controls
            for length in range(1, len(control) + 1)
            for anchor in ["" if length == len(control) else r"\s*\Z"]
        ]
        self._openers = re.compile(
            "|".join(dict.fromkeys(patterns)) or "(?!)", re.IGNORECASE
        )

    def escape(self, text: str) -> str:
        return self._openers.sub(r"\g<0>\\&", text.replace("\\", "\\\\"))

    def escape_role(self, role: str) -> str:
        return self.escape(role).replace("\n", "\\/")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(
            r"\\(.)", lambda match: {"&": "", "/": "\n"}.get(match[1], match[1]), text
        )


def format_conversations(
    turns: DataFrame,
    template: str = CHATML,
    controls: Sequence[str] = CHATML_CONTROLS,
    turns_per_part: int = 256,
    **constants: object,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``, the code point ranges
    that the template marks as generated. Conversations longer than ``turns_per_part`` turns are
    split into parts, numbered from 0 and rendered by different tasks; concatenating the parts gives
    the full text. Any ``controls`` in roles and texts are escaped. ``constants`` are passed to the
    template as variables; ``add_generation_prompt`` defaults to false.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null id form one conversation.
    """
    compiled = compile_template(
        template, **{"add_generation_prompt": False, **constants}
    )
    escaper = Escaper(controls)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rendered = (
            _render_part(part, compiled, escaper, turns_per_part) for part in parts
        )
        return _to_record_batches(rendered, _RENDERED_SCHEMA)

    return _parts(turns, turns_per_part).mapInArrow(
        render, from_arrow_schema(_RENDERED_SCHEMA)
    )


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``CHATML`` into unescaped (role, text) pairs."""
    return [tuple(map(Escaper.unescape, turn)) for turn in _CHATML_TURN.findall(text)]


def compute_chatml_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation digests of ``CHATML`` output to verify that rendering is lossless.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    sequential, so the parts of a long conversation stream through one task in small batches.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in split_batches(batches, "text")
            for part in batch.to_pylist()
        )
        conversations = groupby(parts, lambda part: part["conv_id"])
        return _to_record_batches(
            (_digest_conversation(*conversation) for conversation in conversations),
            _DIGEST_SCHEMA,
        )

    multipart = formatted.where("n_parts > 1").repartition("conv_id")
    groups = [
        formatted.where("n_parts = 1"),
        multipart.sortWithinPartitions("conv_id", "part"),
    ]
    return union_all(
        parts.mapInArrow(digest, from_arrow_schema(_DIGEST_SCHEMA)) for parts in groups
    )


def _parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conv_id``, ``part``, sorted ``messages`` and ``n_turns`` (null unless multipart)."""
    role = make_valid_utf8(coalesce("role", lit(""))).alias("role")
    df = turns.select(
        struct(col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        struct("turn", role, make_valid_utf8(text_or_empty()).alias("text")).alias(
            "message"
        ),
    )
    turn_counts = aggregate(df, ["conversation"], "count(*) AS n_turns")
    long_convs = stage(
        turn_counts.where(col("n_turns") > turns_per_part), "long-conversations"
    )
    with_parts = df.join(long_convs, "conversation", "left_anti").selectExpr(
        "*", "0L AS part", "CAST(NULL AS BIGINT) AS n_turns"
    )
    if not long_convs.isEmpty():
        turns_to_split = df.join(long_convs, "conversation", "left_semi")
        with_parts = with_parts.unionByName(
            _split_into_parts(turns_to_split, turns_per_part)
        )
    keyed_messages = transform(
        collect_list("message"),
        lambda msg: struct(_turn_sort_key(msg), msg.alias("message")),
    )
    messages = sort_array(keyed_messages).message.alias("messages")
    grouped = with_parts.groupBy("conversation", "part", "n_turns").agg(messages)
    return grouped.selectExpr(
        "conversation.id AS conv_id", "part", "n_turns", "messages"
    )


def _turn_sort_key(message: Column) -> Column:
    """Build a sort key with only the text's prefix and hash, as range partitioning samples keys."""
    turn, text = message.turn, message.text
    return struct(
        turn.isNull(), turn, message.role, left(text, lit(64)), xxhash64(text)
    )


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign turns to parts with a range sort, which spreads even duplicate rows across tasks."""
    sort_keys = ["conversation", _turn_sort_key(col("message")), "ordinal"]
    ordered = stage_with_ordinal(
        stage_with_ordinal(df, "turns").orderBy(*sort_keys), "turns"
    )
    numbered = running_sum(
        ordered, ["conversation"], "ordinal", "shiftright(ordinal, 16)", "1"
    )
    return numbered.selectExpr(
        *df.columns,
        f"(running_sum - 1) DIV {turns_per_part} AS part",
        "group_sum AS n_turns",
    )


def _render_part(
    part: dict, template: CompiledTemplate, escaper: Escaper, turns_per_part: int
) -> tuple:
    first_turn = part["part"] * turns_per_part
    n_turns = part["n_turns"] or len(part["messages"])
    output = Output()
    if first_turn == 0:
        template.opening({}, output)
    for index, message in enumerate(part["messages"], first_turn):
        context = {
            "message.role": escaper.escape_role(message["role"]),
            "message.content": escaper.escape(message["text"]),
            "loop.index": index + 1,
            "loop.index0": index,
            "loop.first": index == 0,
            "loop.last": index == n_turns - 1,
            "loop.length": n_turns,
        }
        template.turn(context, output)
    if first_turn + len(part["messages"]) == n_turns:
        template.closing({}, output)
    n_parts = -(-n_turns // turns_per_part)
    return (
        part["conv_id"],
        part["part"],
        n_parts,
        "".join(output.pieces),
        output.loss_spans,
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_chatml(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = Escaper.unescape(part["text"][span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(
        enumerate(rows), lambda entry: entry[0] // _ROWS_PER_BATCH
    ):
        structs = pa.array([row for _, row in indexed_rows], pa.struct(schema))
        yield pa.RecordBatch.from_struct_array(structs)
