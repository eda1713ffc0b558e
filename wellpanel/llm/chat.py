"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one block::

    <turn>user<text>Hello<more>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a role or text is escaped by inserting a backslash after its ``<``, even if it already has some.
Nothing else changes, so message content cannot inject a turn and the original turns can be recovered exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.expressions import bind_once, text_or_empty, prefix_scan
from wellpanel.operators.lookup import join_lookup
from wellpanel.operators.ordered import with_running_sums
from wellpanel.sources.workspace import materialize

OPEN = "<turn>"
TEXT = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"\\*+(?:turn|text|more|/turn)>"


def format_conversations(
    turns_df: DataFrame, trained_role: str = "assistant", segment_turns: int = 512
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, segment, n_segments, formatted, loss_mask)`` rows.

    The loss mask holds a ``(start, end)`` span, in code points of ``formatted``, for each text of ``trained_role``.
    Conversations longer than ``segment_turns`` turns are split into segments to bound the number of turns per row.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Null roles and texts are treated as empty,
    duplicate rows are kept, and rows with a null id form one conversation. Other columns are ignored.
    """
    if segment_turns < 1:
        raise ValueError(f"A segment needs at least one turn, not {segment_turns}")
    df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text", "copies"))
    )
    expanded_turns = F.flatten(
        F.transform(sorted_turns, lambda turn: F.array_repeat(turn, turn["copies"]))
    )
    keys = ["conv_id", "segment", "n_segments"]
    segments_df = (
        _assign_segments(df, segment_turns)
        .groupBy(*keys)
        .agg(
            _add_turn_markers(_merge_consecutive_turns(expanded_turns)).alias("pieces")
        )
    )
    formatted = F.transform(
        "pieces", lambda piece: F.concat(piece["before"], piece["text"], piece["after"])
    )
    mask = _build_loss_mask(F.col("pieces"), trained_role)
    return segments_df.select(
        *keys, F.array_join(formatted, "").alias("formatted"), mask.alias("loss_mask")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original ``(role, text)`` turns."""

    def parse_block(parts: Column) -> Column:
        role = _unescape_markers(F.substr(parts[0], F.lit(len(OPEN) + 1))).alias("role")
        return F.transform(
            F.split(parts[1], MORE),
            lambda text: F.struct(role, _unescape_markers(text).alias("text")),
        )

    blocks = F.array_remove(F.split(formatted, CLOSE), "")
    return F.flatten(
        F.transform(blocks, lambda block: bind_once(F.split(block, TEXT), parse_block))
    )


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape the text covered by the loss mask and concatenate it without separators."""
    texts = F.transform(
        loss_mask,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(texts, _unescape_markers), "")


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, f"<(?={_MARKER_SUFFIX_PATTERN})", r"<\\")


def _unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(?={_MARKER_SUFFIX_PATTERN})", "<")


def _assign_segments(df: DataFrame, size: int) -> DataFrame:
    """Add ``segment``, ``n_segments`` and ``copies`` (the row's multiplicity). Only long conversations are sorted."""
    key = F.struct("conv_id").alias("conversation")
    segment_counts_df = df.groupBy(key).agg(
        F.ceil(F.count("*") / size).alias("n_segments")
    )
    long_convs_df = materialize(segment_counts_df.filter("n_segments > 1"))
    defaults = {
        "segment": F.lit(0).cast("long"),
        "n_segments": F.lit(1).cast("long"),
        "copies": F.lit(1),
    }
    if long_convs_df.isEmpty():
        return df.withColumns(defaults)

    joined_df = join_lookup(
        df.select("*", key), long_convs_df, ["conversation"], "left"
    ).drop("conversation")
    turn_counts_df = materialize(
        joined_df.filter("n_segments > 1").groupBy(joined_df.columns).count()
    )
    offsets_df = with_running_sums(
        turn_counts_df, ["conv_id"], ["turn", "role", "text"], {"stop": "count"}
    )
    exploded_df = offsets_df.withColumn(
        "segment",
        F.expr(f"explode(sequence((stop - count) div {size}, (stop - 1) div {size}))"),
    )
    copies = F.expr(
        f"int(least(stop, (segment + 1) * {size}) - greatest(stop - count, segment * {size}))"
    )
    single_segment_df = joined_df.filter("n_segments IS NULL").withColumns(defaults)
    return single_segment_df.unionByName(
        exploded_df.withColumn("copies", copies).drop("count", "stop")
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))

        last_block = F.try_element_at(blocks, F.lit(-1))
        text = F.array(turn["text"])
        merged = F.concat(
            F.slice(blocks, 1, F.size(blocks) - 1),
            make_block(F.concat(last_block["texts"], text)),
        )
        return F.when(last_block["role"] == turn["role"], merged).otherwise(
            F.concat(blocks, make_block(text))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _add_turn_markers(blocks: Column) -> Column:
    """Return one struct per turn with its role, its escaped text and the markers ``before`` and ``after`` it."""

    def format_block(block: Column) -> Column:
        def format_turn(text: Column, index: Column) -> Column:
            header = F.concat(F.lit(OPEN), _escape_markers(block["role"]), F.lit(TEXT))
            return F.struct(
                block["role"].alias("role"),
                F.when(index == 0, header).otherwise(MORE).alias("before"),
                _escape_markers(text).alias("text"),
                F.when(index == F.size(block["texts"]) - 1, CLOSE)
                .otherwise("")
                .alias("after"),
            )

        return F.transform(block["texts"], format_turn)

    return F.flatten(F.transform(blocks, format_block))


def _build_loss_mask(pieces: Column, trained_role: str) -> Column:
    def to_span(piece: Column, piece_end: Column) -> Column:
        end = piece_end - F.length(piece["after"])
        bounds = F.struct(
            (end - F.length(piece["text"])).alias("start"), end.alias("end")
        )
        return F.when(piece["role"] == trained_role, bounds)

    lengths = F.transform(
        pieces,
        lambda piece: sum(
            F.length(piece[field]) for field in ("before", "text", "after")
        ),
    )
    return F.array_compact(F.zip_with(pieces, prefix_scan(lengths), to_span))
