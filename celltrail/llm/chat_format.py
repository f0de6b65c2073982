"""Render conversations as training text with a loss mask, using a compiled template.

A long conversation is split into blocks of turns that can be rendered by separate tasks. Turns are
streamed through the template and emitted in parts of bounded size, so a conversation never has to
fit in memory or in a single row.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from celltrail.functions.times import floor_div
from celltrail.llm.corpus import sanitise_text
from celltrail.llm.tasks import Batches, map_batches
from celltrail.llm.template_compiler import Fragment, SequenceChunk, compile_template
from celltrail.llm.template_syntax import TemplateError
from celltrail.operators.rows import union_by_name

_BATCH_ROWS = 256
_BLOCK_KEYS = ["conv_id", "block"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "block": "int64",
        "part": "int64",
        "is_whole": "bool",
        "text": "string",
        "loss_mask": _SPANS_TYPE,
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "n_turns": "int64",
        "turns_sha256": "string",
        "loss_chars": "int64",
        "loss_sha256": "string",
        "formatted_chars": "int64",
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template over `messages`, a single-pass iterable of records with a `role` and a `text`.

    `controls` maps names to the control strings that delimit turns. They are available as template
    constants, and the `escape` filter escapes them in message text.
    """

    source: str
    controls: Mapping[str, str]

    @cached_property
    def _control_starts(self) -> re.Pattern:
        if any(
            len(control) < 2 or "\\" in control for control in self.controls.values()
        ):
            raise TemplateError(
                "a control string needs two or more characters and no backslash"
            )
        start_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls.values()
        )
        return re.compile("|".join([r"\\", *start_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each control string's first character."""
        return self._control_starts.sub(r"\g<0>\\", text)

    def compile(self) -> Callable[..., Iterator[Fragment]]:
        return compile_template(self.source, self.controls, {"escape": self.escape})


def unescape(text: str) -> str:
    """Undo `ChatTemplate.escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


#: Every turn has its own end marker, and the loss mask covers only the assistant's text.
INSTRUCT = ChatTemplate(
    source="""
        {{- begin -}}
        {%- for message in messages -%}
            {%- set text = message.text | escape -%}
            {%- if message.role == 'user' -%}
                {{ user }}{{ text }}{{ user_end }}
            {%- elif message.role == 'assistant' -%}
                {{ reply }}{% generation %}{{ text }}{% endgeneration %}{{ reply_end }}
            {%- else -%}
                {{ role }}{{ message.role | escape }}{{ says }}{{ text }}{{ role_end }}
            {%- endif -%}
        {%- endfor -%}
    """,
    controls={
        "begin": "<s>",
        "user": "[INST]",
        "user_end": "[/INST]",
        "reply": "[REPLY]",
        "reply_end": "</s>",
        "role": "[ROLE]",
        "says": "[SAYS]",
        "role_end": "[/ROLE]",
    },
)


def _map_consecutive_groups(
    df: DataFrame,
    keys: list[str],
    group_func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each group of consecutive rows with equal `keys` through `group_func`."""

    def process_partition(batches: Batches) -> Batches:
        records = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(records, lambda row: {key: row[key] for key in keys})
        results = (
            key | result for key, group in groups for result in group_func(group)
        )
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return map_batches(df, process_partition, from_arrow_schema(schema))


def _split_into_parts(
    fragments: Iterator[Fragment], part_chars: int, only_block: bool
) -> Iterator[dict]:
    part, texts, mask, length = 0, [], [], 0

    def build_part(is_whole: bool) -> dict:
        return {
            "part": part,
            "is_whole": is_whole,
            "text": "".join(texts),
            "loss_mask": mask,
        }

    for text, is_generated in fragments:
        if length >= part_chars:
            yield build_part(is_whole=False)
            part, texts, mask, length = part + 1, [], [], 0
        if is_generated:
            mask.append((length, length + len(text)))
        texts.append(text)
        length += len(text)
    yield build_part(is_whole=only_block and part == 0)


def _build_block_headers(turns: DataFrame) -> DataFrame:
    """Build one header row per block with `n_before` (preceding turns) and a `more_follow` flag."""
    window = Window.partitionBy("conv_id").orderBy("block")
    n_before = (F.sum("count").over(window) - F.col("count")).alias("n_before")
    more_follow = F.lead("count").over(window).isNotNull().alias("more_follow")
    return (
        turns.groupBy(*_BLOCK_KEYS).count().select(*_BLOCK_KEYS, n_before, more_follow)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    block_turns: int = 1024,
    part_chars: int = 2**18,
) -> DataFrame:
    """Render each conversation as `text` with a `loss_mask` of `start`/`end` code point offsets.

    A conversation produces one row with `is_whole` set, unless its turn numbers span several blocks
    or its text exceeds `part_chars`. Its rows are then sequenced by `block` and `part`.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns, a null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored.
    """
    render = template.compile()

    def render_block(rows: Iterator[dict]) -> Iterator[dict]:
        n_before, more_follow = itemgetter("n_before", "more_follow")(next(rows))
        messages = SequenceChunk(rows, n_before, more_follow)
        fragments = (
            fragment for fragment in render(messages=messages) if messages.is_own_output
        )
        return _split_into_parts(
            fragments, part_chars, only_block=not (n_before or more_follow)
        )

    block = F.coalesce(floor_div(F.col("turn"), block_turns), F.lit(2**63 - 1)).alias(
        "block"
    )
    role = sanitise_text("role").alias("role")
    text = sanitise_text().alias("text")
    turns = turns.select(F.col("conv_id").cast("long"), block, "turn", role, text)
    sort_keys = *map(F.asc_nulls_last, ("n_before", "turn")), "role", "text"
    partitioned = union_by_name(turns, _build_block_headers(turns)).repartition(
        *_BLOCK_KEYS
    )
    return _map_consecutive_groups(
        partitioned.sortWithinPartitions(*_BLOCK_KEYS, *sort_keys),
        _BLOCK_KEYS,
        render_block,
        _PARTS_SCHEMA,
    )


def _digest_conversation(parts: Iterator[dict]) -> Iterator[dict]:
    markers = INSTRUCT.controls
    end_markers = [markers[name] for name in ("user_end", "reply_end", "role_end")]
    replacements = dict.fromkeys(markers.values(), "") | dict.fromkeys(
        [markers["says"], *end_markers], "\n"
    )
    replacements |= {markers["user"]: "user\n", markers["reply"]: "assistant\n"}
    marker_pattern = re.compile("|".join(map(re.escape, replacements)))

    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"]
        turns_hash.update(
            unescape(
                marker_pattern.sub(lambda match: replacements[match[0]], text)
            ).encode()
        )
        loss_text = unescape(
            "".join(text[span["start"] : span["end"]] for span in part["loss_mask"])
        )
        loss_hash.update(loss_text.encode())
        n_turns += sum(map(text.count, end_markers))
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    yield {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute checksums and counts for each conversation formatted with `INSTRUCT`.

    `turns_sha256` hashes each turn's role and text, both newline-terminated, and `loss_sha256`
    hashes the text covered by the loss mask. They match the input's checksums if and only if
    formatting neither lost nor added content.
    """
    multipart = formatted.where("NOT is_whole").repartition("conv_id")
    ordered_dfs = formatted.where("is_whole"), multipart.sortWithinPartitions(
        *_BLOCK_KEYS, "part"
    )
    return union_by_name(
        *(
            _map_consecutive_groups(
                df, ["conv_id"], _digest_conversation, _DIGESTS_SCHEMA
            )
            for df in ordered_dfs
        )
    )
