"""Token-level formatting of conversations for training.

Each message is tokenized separately and wrapped in markers (special tokens) with reserved ids above the
vocabulary range. Text therefore cannot encode to a marker, and no token crosses a loss mask boundary.
Literal markers in the text are also escaped, so the rendered string is equally unambiguous.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr
from pyspark.sql.pandas.types import from_arrow_schema

from closeout.llm.batches import to_list_array, map_slices, sizes_to_offsets
from closeout.llm.vocabulary import Vocabulary
from closeout.operators.joins import lookup_join
from closeout.operators.numbering import with_row_number
from closeout.sources.scratch import materialize

TURNS_PER_PART = 256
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


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's markers and the vocabulary used to tokenize its text.

    ``wrappers`` maps each role to the opening and closing markers around its text. Turns with any other role
    include the role name: ``other`` holds the markers before the role, between role and text, and after the text.
    The loss mask covers the text of ``trained_roles``, plus their closing markers if ``train_closers`` is set.
    """

    vocabulary: Vocabulary
    begin: str = "<s>"
    wrappers: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closers: bool = False

    def __post_init__(self):
        first_chars = {marker[0] for marker in self.markers}
        suffixes = [marker[1:] for marker in self.markers]
        if (
            len(set(self.markers)) < len(self.markers)
            or not all(suffixes)
            or (first_chars | {"\\"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "Markers must differ, and go on without a backslash or any marker's first character"
            )

    @cached_property
    def markers(self) -> list[str]:
        """All markers in token id order. Their ids start at the vocabulary size."""
        return [
            self.begin,
            *(marker for pair in self.wrappers.values() for marker in pair),
            *self.other,
        ]

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each marker, including already escaped ones."""
        return self._quoted_marker.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._quoted_marker.sub(lambda match: match[1].removesuffix("\\"), text)

    def assemble(self, turns: list[dict], add_bos: bool) -> np.ndarray:
        """Encode turns, each with a ``role`` and ``text``, as token ids."""
        segments = [self._ids(self.begin)] if add_bos else []
        for turn in turns:
            if turn["role"] in self.wrappers:
                prefix, suffix = self.wrappers[turn["role"]]
            else:
                role_prefix, prefix, suffix = self.other
                segments += [
                    self._ids(role_prefix),
                    self.vocabulary.encode(self.escape(turn["role"])),
                ]
            segments += [
                self._ids(prefix),
                self.vocabulary.encode(self.escape(turn["text"])),
                self._ids(suffix),
            ]
        return np.concatenate(segments)

    def loss_mask(self, ids: np.ndarray) -> np.ndarray:
        """Compute the loss mask, using prefix sums of opening and closing markers to find tokens in trained turns."""
        is_start, is_end = (
            np.isin(
                ids,
                self._ids(*(self.wrappers[role][side] for role in self.trained_roles)),
            )
            for side in (0, 1)
        )
        return np.cumsum(is_start) - is_start > np.cumsum(is_end) - (
            is_end & self.train_closers
        )

    def segments(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Split token ids into ``(marker, following text)`` pairs, leaving the text escaped."""
        first_marker_id = len(self.vocabulary)
        spans = np.split(ids, np.flatnonzero(ids >= first_marker_id))[1:]
        return [
            (self.markers[span[0] - first_marker_id], self.vocabulary.decode(span[1:]))
            for span in spans
        ]

    def read_turns(self, ids: np.ndarray) -> list[dict]:
        """Decode token ids back into the turns passed to ``assemble``."""
        role_by_marker = {prefix: role for role, (prefix, _) in self.wrappers.items()}
        turns = []
        for marker, text in self.segments(ids):
            if marker == self.other[0]:
                role_by_marker[self.other[1]] = self.unescape(text)
            elif marker in role_by_marker:
                turns.append(
                    {"role": role_by_marker[marker], "text": self.unescape(text)}
                )
        return turns

    def read_masked(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and unescape the text selected by ``mask``, excluding markers."""
        bounds = np.flatnonzero(
            np.diff(mask & (ids < len(self.vocabulary)), prepend=False, append=False)
        )
        return "".join(
            self.unescape(self.vocabulary.decode(ids[start:end]))
            for start, end in bounds.reshape(-1, 2)
        )

    def _ids(self, *markers: str) -> np.ndarray:
        return np.array(
            [len(self.vocabulary) + self.markers.index(marker) for marker in markers],
            np.int32,
        )

    @cached_property
    def _quoted_marker(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(marker[0])}\\*+(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return re.compile(f"({'|'.join(patterns)})")


def format_chats(
    turns_df: DataFrame, template: ChatTemplate, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Tokenize ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, input_ids, loss_mask, formatted)``.

    Each conversation produces one row. Those over ``turns_per_part`` turns are split into parts, numbered from 0,
    that can be concatenated. This avoids holding a very long conversation in one task, without truncating it.

    Every row is treated as a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then role and
    text. A null role or text becomes an empty string, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces an empty result.
    """
    broadcast_template = turns_df.sparkSession.sparkContext.broadcast(template)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        chat_template = broadcast_template.value
        is_first_part = batch["part"].to_numpy() == 0
        parts = [
            chat_template.assemble(*part)
            for part in zip(batch["turns"].to_pylist(), is_first_part)
        ]
        ids = np.concatenate(parts)
        offsets = sizes_to_offsets(np.fromiter(map(len, parts), np.int64))
        return {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "input_ids": to_list_array(offsets, ids),
            "loss_mask": to_list_array(offsets, chat_template.loss_mask(ids)),
            "formatted": [
                "".join(marker + text for marker, text in chat_template.segments(part))
                for part in parts
            ],
        }

    fill_null_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", *fill_null_exprs
    )
    numbered_df = with_row_number(
        normalized_df, "position", "conv_id", asc_nulls_last("turn"), "role", "text"
    )
    conv_stats_df = numbered_df.groupBy("conv_id").agg(
        expr("min(position) AS first"), expr("count(*) AS n_turns")
    )
    long_convs_df = conv_stats_df.where(f"n_turns > {turns_per_part}").drop("n_turns")
    # Rows with a null conv_id sort first, so their positions already start at 1.
    part = expr(
        f"coalesce((position - IF(conv_id IS NULL, 1, first)) DIV {turns_per_part}, 0) AS part"
    )
    grouped = lookup_join(
        numbered_df,
        materialize(long_convs_df).rows,
        "conv_id",
        "left",
        spread="position",
    ).groupBy("conv_id", part)
    parts_df = grouped.agg(
        expr("sort_array(collect_list(struct(position, role, text))) AS turns"),
        expr("sum(octet_length(text) + octet_length(role) + 1) AS size"),
    )
    schema = "conv_id long, part long, input_ids array<int>, loss_mask array<boolean>, formatted string"
    return map_slices(parts_df, "size", encode_batch, schema)


def decode_chats(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode ``format_chats`` output into ``(conv_id, part, turns, loss_text, formatted_chars)``.

    ``turns`` and ``loss_text`` use only the token ids and loss mask, so they show what a model would be trained on.
    """
    broadcast_template = formatted_df.sparkSession.sparkContext.broadcast(template)
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids, masks = (
            [row.values.to_numpy(False) for row in batch[name]]
            for name in ("input_ids", "loss_mask")
        )
        return {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "turns": pa.array(
                [broadcast_template.value.read_turns(row) for row in ids],
                pa.list_(turn_type),
            ),
            "loss_text": list(map(broadcast_template.value.read_masked, ids, masks)),
            "formatted_chars": batch["size"],
        }

    df = formatted_df.selectExpr(
        "conv_id", "part", "input_ids", "loss_mask", "bigint(length(formatted)) AS size"
    )
    decoded_schema = "turns array<struct<role string, text string>>, loss_text string, formatted_chars long"
    return map_slices(
        df, "size", decode_batch, f"conv_id long, part long, {decoded_schema}"
    )


def digest_chats(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row of checksums per formatted conversation, for validation against the source before training.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns. ``loss_sha256`` hashes
    the ``loss_chars`` code points selected by the loss mask. Parts are decoded in their existing partitions.
    Hashing is order-dependent, so each conversation's parts are then streamed sequentially through a single task.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, lambda part: part["conv_id"])
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)
            for rows in batched(digests, 10_000)
        )

    sorted_df = (
        decode_chats(formatted_df, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return sorted_df.mapInArrow(digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
