"""Tokenize conversations into token ids with a loss mask.

Each conversation is rendered in full and encoded once. The renderer records the byte span of each
text to train on, and the token lengths give each token's byte span. Both lists are sorted, so the
mask is computed by binary search.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import sizes_to_offsets, chunk_by_weight, iter_rows
from tallyhouse.llm.frames import broadcast_if_small, sanitize_text
from tallyhouse.llm.vocabulary import Vocabulary, make_text_encoder
from tallyhouse.storage.scratch import materialize

PART_CHARS = 1 << 20

# Fixed overhead per turn, so that empty turns also count toward the part size limit.
_TURN_CHARS = 32
_FORMATTED_SCHEMA = "part bigint, is_whole boolean, text string, ids array<int>, loss_mask array<boolean>"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_AUDIT_SCHEMA = "n_turns bigint, loss_chars bigint, formatted_chars bigint, turns string, loss string"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opener`` role ``separator`` text ``closer``. Markers are special tokens.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker or control string, so content is never interpreted as markup.
    """

    opener: str = "<|turn|>"
    separator: str = "<|text|>"
    closer: str = "<|end|>"
    # The control strings of widely used chat formats.
    controls: Sequence[str] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(
            len(text) < 2 or "\\" in text for text in (*self.markers, *self.controls)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The special tokens in id order. Their ids start after the vocabulary's."""
        return self.opener, self.separator, self.closer

    @cached_property
    def _reserved(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, ("\\", *self.markers, *self.controls)))
        )

    def escape(self, text: str) -> str:
        """Escape all backslashes, markers and control strings in the text."""
        if not self._reserved.search(text):
            return text
        return re.sub(f"(?s)(?={self._reserved.pattern}).", r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text

    def pieces(self, role: str, text: str) -> tuple[str, ...]:
        """Render a turn as ``(opener, escaped role, separator, escaped text, closer)``."""
        return (
            self.opener,
            self.escape(role),
            self.separator,
            self.escape(text),
            self.closer,
        )

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into ``(role, text)`` pairs."""
        turns = (
            turn.removesuffix(self.closer) for turn in rendered.split(self.opener)[1:]
        )
        return [tuple(map(self.unescape, turn.split(self.separator))) for turn in turns]


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    train_on_closer: bool = False,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render and tokenize conversations from ``(conv_id, turn, role, text)`` rows.

    Returns ``(conv_id, part, is_whole, text, ids, loss_mask)``. The mask is true for exactly the
    text tokens of ``trained_roles``, plus their closing markers if ``train_on_closer`` is set.
    Each conversation produces one row unless it exceeds ``part_chars``, in which case it is split
    at turn boundaries and distributed across tasks. Concatenating its rows in ``part`` order gives
    the same text, ids and mask as the unsplit conversation.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. Null roles and texts are treated as empty, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored.
    """
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    schema = StructType(
        [sanitized.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )
    broadcast_ranks = turns.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    token_sizes = np.array(
        [len(token or b"") for token in _build_token_table(vocabulary, template)],
        np.int16,
    )
    pattern = vocabulary.pattern

    def format_part(part: list[dict], encode: Callable[[str], np.ndarray]) -> dict:
        pieces = [
            piece
            for turn in part
            for piece in template.pieces(turn["role"], turn["text"])
        ]
        text = "".join(pieces)
        ids = encode(text)
        offsets = sizes_to_offsets([len(piece.encode()) for piece in pieces])
        loss_indices = (
            5 * np.flatnonzero([turn["role"] in trained_roles for turn in part]) + 3
        )
        mask = _overlap_mask(
            sizes_to_offsets(token_sizes[ids]),
            offsets[loss_indices],
            offsets[loss_indices + 1 + train_on_closer],
        )
        return {"text": text, "ids": ids, "loss_mask": mask}

    def iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = make_text_encoder(broadcast_ranks.value, pattern, template.markers)
        sections = groupby(iter_rows(batches), itemgetter("conv_id", "section"))
        for (conv_id, section), section_turns in sections:
            for i, part in enumerate(
                chunk_by_weight(section_turns, _turn_weight, part_chars)
            ):
                metadata = {
                    "part": ((section or 0) << 32) + i,
                    "is_whole": section is None,
                }
                yield {"conv_id": conv_id} | metadata | format_part(part, encode)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_weight(
            iter_parts(batches), lambda part: len(part["text"]), PART_CHARS
        ):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))

    return (
        _with_section(sanitized, part_chars)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(format_batches, schema)
    )


def audit_conversations(
    formatted: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each conversation from only its ids and mask, and return counts and SHA-256 digests.

    ``turns_sha256`` hashes role, newline, text, newline for every turn, and ``loss_sha256`` hashes
    the unescaped text selected by the mask. Unsplit conversations are hashed without a shuffle.
    Split conversations are hashed incrementally, one part at a time.
    """
    broadcast_tokens = formatted.sparkSession.sparkContext.broadcast(
        _build_token_table(vocabulary, template)
    )
    schema = StructType.fromDDL(_AUDIT_SCHEMA)

    def decode_ids(ids: pa.Array) -> str:
        return b"".join(
            map(broadcast_tokens.value.__getitem__, ids.to_numpy().tolist())
        ).decode()

    def audit_part(part: pa.StructScalar) -> dict:
        ids = part["ids"].values
        rendered = decode_ids(ids)
        escaped_loss_text = decode_ids(ids.filter(part["loss_mask"].values))
        turns = template.parse(rendered)
        loss_text = template.unescape(escaped_loss_text)
        texts = {
            "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
            "loss": loss_text,
        }
        if part["is_whole"].as_py():
            texts = {
                name: hashlib.sha256(t.encode()).hexdigest()
                for name, t in texts.items()
            }
        return texts | dict(
            zip(_COUNT_COLUMNS, (len(turns), len(loss_text), len(rendered)))
        )

    @arrow_udf(schema)
    def audit_udf(parts: pa.Array) -> pa.Array:
        return pa.array(map(audit_part, parts), pa.struct(to_arrow_schema(schema)))

    audited = formatted.withColumn(
        "read", audit_udf(struct("is_whole", "ids", "loss_mask"))
    )
    parts = materialize(
        audited.select("conv_id", "part", "is_whole", "read.*"), "chat-parts"
    )
    unsplit_audits = parts.where("is_whole").select("conv_id", *schema.names)
    split_audits = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select(*unsplit_audits.columns)
        .mapInArrow(
            partial(_digest_parts, schema=to_arrow_schema(unsplit_audits.schema)),
            unsplit_audits.schema,
        )
    )
    return unsplit_audits.union(split_audits).selectExpr(
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
    )


def _build_token_table(
    vocabulary: Vocabulary, template: ChatTemplate
) -> list[bytes | None]:
    return vocabulary.token_bytes() + [marker.encode() for marker in template.markers]


def _turn_weight(turn: dict) -> int:
    return len(turn["role"]) + len(turn["text"]) + _TURN_CHARS


def _with_section(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add ``section``, which splits oversized conversations by turn range and is null otherwise."""
    weight = F.sum(length("role") + length("text") + _TURN_CHARS)
    turn = col("turn").cast("double")
    sizes = turns.groupBy(col("conv_id").alias("oversized_id")).agg(
        ceil(weight / part_chars).alias("n_sections"),
        F.min(turn).alias("first"),
        F.max(turn).alias("last"),
    )
    oversized = broadcast_if_small(
        materialize(sizes.where("n_sections > 1"), "long-chats")
    )
    relative_position = (turn - col("first")) / (col("last") - col("first") + 1)
    section = coalesce(floor(relative_position * col("n_sections")), "n_sections")
    joined = turns.join(oversized, expr("conv_id <=> oversized_id"), "left")
    return joined.select(*turns.columns, section.alias("section"))


def _overlap_mask(
    token_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any of the sorted byte spans."""
    start_indices = np.searchsorted(token_offsets[1:], starts, side="right")
    end_indices = np.searchsorted(token_offsets[:-1], ends, side="left")
    mask = np.zeros(len(token_offsets) - 1, bool)
    for start, end in zip(start_indices, end_indices):
        mask[start:end] = True
    return mask


def _digest_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for conv_id, parts in groupby(iter_rows(batches), itemgetter("conv_id")):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        digests = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        hex_digests = {name: digest.hexdigest() for name, digest in digests.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | counts | hex_digests], schema
        )
