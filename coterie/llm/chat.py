"""Render conversations as training text with a loss mask, using only native Spark expressions."""

import re
from dataclasses import dataclass
from itertools import groupby, permutations
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from coterie.llm.expressions import bind_once, reduce_array


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings used to render a conversation, and the roles included in the training loss.

    Consecutive turns with the same role form a message::

        <s><|im_start|>user<|im_sep|>one turn<|im_more|>the next<|im_end|> ... </s>

    ``reserved`` lists the tokenizer's other special tokens. A control string inside a text or role is
    escaped by inserting a backslash after its first character, even if backslashes are already
    there. Escaping is reversible and leaves all other text unchanged.
    """

    begin: str = "<s>"
    end: str = "</s>"
    open_message: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    next_turn: str = "<|im_more|>"
    close_message: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or special_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, and first characters"
                " that stand nowhere else in them"
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in text."""
        markers = (
            self.begin,
            self.end,
            self.open_message,
            self.after_role,
            self.next_turn,
        )
        return (*markers, self.close_message, *self.reserved)

    def _opener(self) -> str:
        """Build a regex matching the first character of any control string, escaped or not."""
        patterns = []
        for first_char, controls in groupby(sorted(self.controls), itemgetter(0)):
            suffixes = "|".join(re.escape(control[1:]) for control in controls)
            patterns.append(rf"{re.escape(first_char)}(?=\\*+(?:{suffixes}))")
        return "|".join(patterns)

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return regexp_replace(text, f"({self._opener()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"({self._opener()})\\", "$1")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int | None = None,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, formatted, loss_spans)``.

    ``loss_spans`` holds zero-based ``(start, stop)`` UTF-8 byte offsets of the turns included in the loss.
    By default each conversation becomes one row with segment 0, so it must fit in a single value. For unbounded
    conversations, ``segment_turns`` renders each range of that many turn numbers independently, in any task.

    A null text or role is treated as empty. Turns are sorted by number (nulls last), then role and
    text; duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation,
    extra columns are ignored, and empty input produces empty output.
    """
    turn_number = col("turn").cast("bigint")
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    segment = (
        floor(turn_number / segment_turns) if segment_turns else lit(0).cast("bigint")
    )
    turn = struct(
        turn_number.isNull().alias("unnumbered"), turn_number.alias("turn"), role, text
    )
    segmented = turns.select("conv_id", segment.alias("segment"), turn.alias("turn"))
    chats = segmented.groupBy("conv_id", "segment").agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def to_message_array(turn: Column) -> Column:
        return array(
            _message_struct(
                template.escape(turn["role"]), array(template.escape(turn["text"]))
            )
        )

    messages = reduce_array(transform("turns", to_message_array), _merge_messages)
    body = flatten(
        transform(messages, lambda message: _render_message(message, template))
    )
    fragments = concat(
        array(_fragment_struct(lit(template.begin))),
        body,
        array(_fragment_struct(lit(template.end))),
    )
    return chats.withColumn("pieces", fragments).select(
        "conv_id",
        "segment",
        array_join("pieces.text", "").alias("formatted"),
        reduce_array(transform("pieces", _build_loss_mask), _concat_loss_masks)[
            "spans"
        ].alias("loss_spans"),
    )


def _message_struct(role: Column, texts: Column) -> Column:
    return struct(role.alias("role"), texts.alias("texts"))


def _merge_messages(before: Column, after: Column) -> Column:
    """Concatenate two message arrays, merging the messages at the boundary if they have the same role."""
    last, first = element_at(before, -1), after[0]
    boundary = array(
        _message_struct(last["role"], concat(last["texts"], first["texts"]))
    )
    merged = concat(
        F.slice(before, 1, size(before) - 1), boundary, F.slice(after, 2, size(after))
    )
    return when(last["role"] == first["role"], merged).otherwise(concat(before, after))


def _fragment_struct(text: Column, in_loss: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(in_loss).alias("learned"))


def _render_message(message: Column, template: ChatTemplate) -> Column:
    """Render a message as fragments: a marker and the text for each turn, then a closing marker."""
    header = concat(
        lit(template.open_message), message["role"], lit(template.after_role)
    )
    in_loss = message["role"].isin(list(template.learned_roles))

    def render_turn(text: Column, index: Column) -> Column:
        marker = when(index == 0, header).otherwise(template.next_turn)
        return array(_fragment_struct(marker), _fragment_struct(text, in_loss))

    footer = _fragment_struct(lit(template.close_message))
    return concat(flatten(transform(message["texts"], render_turn)), array(footer))


def _span_struct(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _build_loss_mask(piece: Column) -> Column:
    num_bytes = octet_length(piece["text"])
    spans = array_repeat(_span_struct(lit(0), num_bytes), piece["learned"].cast("int"))
    return struct(num_bytes.alias("size"), spans.alias("spans"))


def _concat_loss_masks(before: Column, after: Column) -> Column:
    offset = before["size"]
    shifted = transform(
        after["spans"],
        lambda span: _span_struct(span["start"] + offset, span["stop"] + offset),
    )
    return struct(
        (offset + after["size"]).alias("size"),
        concat(before["spans"], shifted).alias("spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse ``formatted`` text back into an ordered array of ``(role, text)`` turns."""

    def parse_message(parts: Column) -> Column:
        role = template.unescape(substring_index(parts[0], template.open_message, -1))
        texts = split(parts[1], re.escape(template.next_turn))
        return transform(
            texts,
            lambda t: struct(role.alias("role"), template.unescape(t).alias("text")),
        )

    chunks = split(formatted, re.escape(template.close_message))
    messages = F.filter(chunks, lambda piece: piece != template.end)
    message_parts = transform(
        messages, lambda message: split(message, re.escape(template.after_role))
    )
    return flatten(transform(message_parts, parse_message))


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_span(data: Column, span: Column) -> Column:
        return template.unescape(
            data.substr(span["start"] + 1, span["stop"] - span["start"]).cast("string")
        )

    return bind_once(
        formatted.cast("binary"),
        lambda data: transform(loss_spans, lambda span: extract_span(data, span)),
    )


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute counts and checksums of the turns and loss text in each row from :func:`format_chats`."""
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"), template)
    parsed = chats.withColumns(
        {
            "turns": parse_turns(col("formatted"), template),
            "learned": array_join(loss_texts, ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
