"""Chat formatting for logs that store a snapshot of the conversation history with every request.

Training on all snapshots would repeat the early turns many times. A rolling hash over each conversation's turns
identifies its prefixes, and an anti-join drops conversations that are a prefix of a longer one. The rest are
rendered with a chat template, along with the spans to compute the training loss on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from areajoin.llm.frames import add_position_within_key, text_or_empty
from areajoin.plans.expressions import column
from areajoin.plans.joins import measure, size_aware_join
from areajoin.plans.lineage import materialize

UNKNOWN_ROLE = "unknown"

_ROLE_ORDER = ["system", "user", "assistant", "tool"]
_TURN_ORDER = ("turn", "role_order", "digest")
_PART_KEYS = ["conv_id", "part"]
# A prefix is keyed by its 128-bit hash, stored as two 64-bit columns, and its length.
_HASH_COLUMNS = ("high", "low")
_PREFIX_KEYS = [*_HASH_COLUMNS, "length"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, its role, ``after_role``, its text, ``end`` and ``separator``."""

    before_role: str
    after_role: str
    end: str
    separator: str = ""
    learned_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", "\n")
ROLE_HEADERS = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one, keeping the lowest id among duplicates.

    The result has ``conv_id``, ``part``, ``n_turns`` (per conversation), ``n_copies`` (occurrences in the log),
    ``text`` and ``learned_spans``: the ``[start, end)`` code point offsets of the text and end marker of each turn
    whose role is in ``template.learned_roles``. Conversations longer than ``turns_per_part`` turns are split across
    rows so that no task has to hold one in full. Concatenate their texts in ``part`` order to reassemble them.

    Conversations are compared by their sequence of roles and texts; turn numbers are only used for sorting. Null
    turn numbers sort first, and ties are ordered system, user, assistant, tool. Duplicate rows count once. A null
    role becomes ``unknown``, null text becomes empty, and text is never truncated or escaped. Rows with a null
    conversation id are dropped, other columns are ignored, and empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    log_df = turns_df.select(
        column(conversation).alias("conv_id"),
        column(turn).alias("turn"),
        coalesce(column(role).cast("string"), lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty(text).alias("text"),
    ).filter("conv_id IS NOT NULL")
    digest = unhex(
        substring(sha2(concat_ws(":", length("role"), "role", "text"), 256), 1, 32)
    )
    log_df = log_df.withColumns(
        {"role_order": array_position(lit(_ROLE_ORDER), col("role")), "digest": digest}
    )
    log_df = _split_into_parts(log_df, turns_per_part)

    maximal_df = _find_maximal_conversations(
        _compute_prefix_hashes(_collect_turns(log_df), turns_per_part)
    )
    part_ids = sequence(
        lit(0), floor((col("n_turns") - 1) / turns_per_part).cast("int")
    )
    maximal_df = maximal_df.withColumn("part", explode(part_ids)).withColumn(
        "key", struct(*_PART_KEYS)
    )
    return _render_parts(
        _collect_turns(log_df, "role", "text").join(maximal_df, "key"), template
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign a ``part`` to each turn. Only conversations that may exceed one part need row numbering."""
    long_ids = measure(
        turns_df.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .select("conv_id")
    )
    if not long_ids.count:
        return turns_df.withColumn("part", lit(0))
    numbered_df = add_position_within_key(
        size_aware_join(turns_df, long_ids, ["conv_id"], "left_semi").distinct(),
        "conv_id",
        *_TURN_ORDER,
    )
    split_df = numbered_df.withColumn(
        "part", floor(col("position") / turns_per_part).cast("int")
    ).drop("position")
    return (
        size_aware_join(turns_df, long_ids, ["conv_id"], "left_anti")
        .withColumn("part", lit(0))
        .unionByName(split_df)
    )


def _collect_turns(turns_df: DataFrame, *content_columns: str) -> DataFrame:
    """Collect each part's distinct ``turns`` in order. Grouping by a single ``key`` avoids a reshuffle on join."""
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER, *content_columns)))
    return (
        turns_df.withColumn("key", struct(*_PART_KEYS))
        .groupBy("key")
        .agg(sorted_turns.alias("turns"))
    )


def _compute_prefix_hashes(parts_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per prefix with its rolling hash: the cumulative XOR of its (position, turn) hashes."""
    turns_df = parts_df.select(
        "key.*", posexplode("turns.digest").alias("index", "digest")
    )
    turns_df = turns_df.withColumn(
        "length", col("part").cast("bigint") * turns_per_part + col("index") + 1
    )
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("length")
    rolling_hashes = [
        bit_xor(xxhash64(lit(name), "length", "digest")).over(part_window).alias(name)
        for name in _HASH_COLUMNS
    ]
    partial_df = materialize(turns_df.select(*_PART_KEYS, "length", *rolling_hashes))

    # Carry the cumulative hash at the end of each full part over to the next part.
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    carry_hashes = [
        bit_xor(name).over(conv_window).alias(f"{name}_before")
        for name in _HASH_COLUMNS
    ]
    carry_df = partial_df.filter(col("length") % turns_per_part == 0).select(
        "conv_id", (col("part") + 1).alias("next"), *carry_hashes
    )
    joined_df = size_aware_join(
        partial_df, carry_df.withColumnRenamed("next", "part"), _PART_KEYS, "left"
    )
    full_hashes = [
        col(name).bitwiseXOR(coalesce(f"{name}_before", lit(0))).alias(name)
        for name in _HASH_COLUMNS
    ]
    return joined_df.select("conv_id", *full_hashes, "length")


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides of the anti-join are first aggregated to one row per hash, so common prefixes cannot skew it.
    """
    conversations_df = prefixes_df.groupBy("conv_id").agg(
        *(max_by(name, "length").alias(name) for name in _PREFIX_KEYS)
    )
    distinct_df = conversations_df.groupBy(*_PREFIX_KEYS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    counts_df = (
        prefixes_df.groupBy(*_PREFIX_KEYS)
        .count()
        .toDF(*(f"prefix_{name}" for name in _PREFIX_KEYS), "n_reaching")
    )
    join_conditions = [col(name) == col(f"prefix_{name}") for name in _PREFIX_KEYS]
    # A longer conversation exists if and only if more conversations share the prefix than end at it.
    maximal_df = distinct_df.join(
        counts_df, [*join_conditions, col("n_reaching") > col("n_copies")], "left_anti"
    )
    return maximal_df.select("conv_id", col("length").alias("n_turns"), "n_copies")


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.before_role), turn.role, lit(template.after_role))
        return concat(header, turn.text, lit(template.end + template.separator))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.at + len(template.before_role + template.after_role) + length(turn.role)
        )
        end = start + length(turn.text) + len(template.end)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role.isin(*template.learned_roles), with_span).otherwise(
            acc.spans
        )
        return struct((end + len(template.separator)).alias("at"), spans.alias("spans"))

    initial_state = expr(
        "struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return parts_df.select(
        *_PART_KEYS,
        "n_turns",
        "n_copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_state, accumulate_spans).spans.alias(
            "learned_spans"
        ),
    )
