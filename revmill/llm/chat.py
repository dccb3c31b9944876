"""Format conversations for training with a compiled chat template, and parse them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

from revmill.functions.values import ColumnLike
from revmill.llm.chat_template import ChatTemplate
from revmill.llm.columns import with_struct_fields
from revmill.llm.tasks import TaskSchema, prepare_workers
from revmill.operators.joins import size_aware_lookup
from revmill.operators.ordered import position, apply_window_scans

BEGIN = "<s>"
TURN = "<|turn|>"
SAYS = "<|says|>"
END = "</s>"

STANDARD_TEMPLATE_SOURCE = """{{ begin }}
{%- for message in messages -%}
    {{ turn + message.role + says }}
    {%- if message.role == "assistant" -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ end }}
{%- endfor %}"""

RENDERED_SCHEMA = TaskSchema(
    text=pa.string(),
    loss_spans=pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
)
DIGEST_SCHEMA = TaskSchema(
    conv_id=pa.int64(),
    n_turns=pa.int64(),
    turns_sha256=pa.string(),
    loss_chars=pa.int64(),
    loss_sha256=pa.string(),
    formatted_chars=pa.int64(),
)


@dataclass(frozen=True)
class ControlStrings:
    """Control strings reserved for the template.

    Occurrences in input text are escaped by inserting a backslash after the first character.
    Occurrences that already have backslashes there get one more, so escaping is reversible.
    All other text is unchanged.
    """

    strings: Sequence[str]

    def __post_init__(self) -> None:
        heads = {text[:1] for text in self.strings}
        tails = [text[1:] for text in self.strings]
        if (
            not tails
            or not all(tails)
            or "\\" in heads
            or set("".join(tails)) & {*heads, "\\"}
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, "
                "and first characters that occur nowhere else in them"
            )

    def escape(self, text: ColumnLike) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._any(r"{head}(?=\\*+{tail})"), r"$0\\")

    def unescape(self, text: ColumnLike) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, self._any(r"(?<={head})\\(?=\\*+{tail})"), "")

    def _any(self, pattern: str) -> str:
        parts = [
            {"head": re.escape(text[0]), "tail": re.escape(text[1:])}
            for text in self.strings
        ]
        return "|".join(map(pattern.format_map, parts))


STANDARD_TEMPLATE = ChatTemplate(
    STANDARD_TEMPLATE_SOURCE, {"begin": BEGIN, "turn": TURN, "says": SAYS, "end": END}
)
# The template's markers, and the instruction markers that many tokenizers reserve.
STANDARD_CONTROLS = ControlStrings((BEGIN, TURN, SAYS, END, "[INST]", "[/INST]"))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = STANDARD_TEMPLATE,
    controls: ControlStrings = STANDARD_CONTROLS,
    *,
    part_turns: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``, the generation spans as
    ``[start, end)`` code point offsets. Conversations with more than ``part_turns`` rows are split
    into parts numbered from 0, so no task has to hold a whole one in memory. Roles and texts are
    escaped.

    All rows are rendered, including duplicates, ordered by turn (nulls last), role and text. A null
    role or text is treated as empty, and rows with a null ID form a single conversation. Other
    columns are ignored. Empty input produces empty output.
    """
    prepare_workers(turns_df.sparkSession)

    @arrow_udf(RENDERED_SCHEMA.spark)
    def render(parts: pa.Array) -> pa.Array:
        rendered = [template.render(**part.as_py()) for part in parts]
        return pa.array(rendered, pa.struct(RENDERED_SCHEMA.arrow))

    def escape_message(row: Column) -> Column:
        return struct(
            *[controls.escape(row[name]).alias(name) for name in ("role", "content")]
        )

    render_args = struct(
        transform("rows", escape_message).alias("messages"),
        (col("part") * part_turns).alias("skipped"),
        "total",
    )
    rendered_df = with_struct_fields(
        _split_conversations(turns_df, part_turns),
        render(render_args),
        RENDERED_SCHEMA.types,
    )
    return rendered_df.select("key.conv_id", "part", "n_parts", "text", "loss_spans")


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse parts in the standard format, adding unescaped ``turns`` and ``loss_text`` columns."""
    unescape = STANDARD_CONTROLS.unescape

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, SAYS, 1), TURN, -1)
        text = substring_index(turn, SAYS, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    return formatted_df.withColumns(
        {
            "turns": transform(
                array_remove(split("text", re.escape(END)), ""), parse_turn
            ),
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from standard-format output alone.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers all text under the loss mask. SHA-256 must be computed sequentially, so the parts of a
    long conversation are streamed through a single task in order.
    """
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts_df = parse_conversations(formatted_df).select(
        col("conv_id").cast("long"),
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        "loss_text",
        length("loss_text").cast("long").alias("loss_chars"),
        length("text").cast("long").alias("formatted_chars"),
    )
    single_part_df = parts_df.filter("n_parts = 1").withColumns(
        {"turns_sha256": sha2("transcript", 256), "loss_sha256": sha2("loss_text", 256)}
    )
    multi_part_df = (
        parts_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.select(*DIGEST_SCHEMA.types).union(
        multi_part_df.mapInArrow(_digest_parts, DIGEST_SCHEMA.spark)
    )


def _split_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts of sorted ``rows``. Only long ones need row numbering."""
    role, content = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    row = struct(
        isnull("turn").alias("is_last"),
        "turn",
        role.alias("role"),
        content.alias("content"),
    )
    keyed_df = turns_df.select(struct("conv_id").alias("key"), row.alias("row"))
    totals_df = keyed_df.groupBy("key").agg(F.count("*").alias("total"))
    joined_df = size_aware_lookup(
        keyed_df, totals_df.filter(col("total") > part_turns), "key"
    )
    sorted_rows = sort_array(collect_list("row")).alias("rows")

    single_part_df = (
        joined_df.filter(isnull("total"))
        .groupBy("key")
        .agg(sorted_rows, F.count("*").alias("total"))
    )
    numbered_df = apply_window_scans(
        joined_df.filter(isnotnull("total")), ["key"], ["row"], place=position()
    )
    part = floor((col("place") - 1) / part_turns).alias("part")
    n_parts = ceil(col("total") / part_turns).alias("n_parts")
    multi_part_df = numbered_df.groupBy("key", "total", part, n_parts).agg(sorted_rows)
    return single_part_df.withColumns({"part": lit(0), "n_parts": lit(1)}).unionByName(
        multi_part_df
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
        for part in conv_parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            counts = {name: count + part[name] for name, count in counts.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], DIGEST_SCHEMA.arrow
        )
