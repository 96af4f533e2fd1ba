"""Format preference pairs as a prompt and two masked completions using only DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editatlas.llm.expressions import prefix_scan
from editatlas.operators.joins import skew_aware_join
from editatlas.runtime import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``before_role + role + after_role + text + end_of_turn``.

    Loss is computed on the text and end marker of turns whose role is in ``trained_roles``.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turn: Column) -> Column:
        header = F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))
        return F.concat(header, turn["text"], F.lit(self.end_of_turn))

    def transcript(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda turn: self.render(turn)), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the transcript's ``(start, end)`` loss spans in code points, end exclusive."""

        def to_loss_span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn["text"]) - len(self.end_of_turn)
            is_trained = turn["role"].isin(list(self.trained_roles))
            return F.when(is_trained, F.struct(start.alias("start"), end.alias("end")))

        end_offsets = prefix_scan(
            F.transform(turns, lambda turn: F.length(self.render(turn)))
        )
        return F.array_compact(F.zip_with(turns, end_offsets, to_loss_span))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs from two ``(conv_id, turn, role, text)`` tables, keyed on ``conv_id``.

    ``fork_turn`` is the first turn number at which the conversations diverge. Earlier turns are
    rendered once, as ``prompt``. The rest form the ``chosen`` and ``rejected`` completions, with
    loss spans in ``chosen_mask`` and ``rejected_mask``.

    A pair is normally a single row with ``part`` 0. To bound task memory for long conversations,
    the three texts continue in a new row for every additional ``turns_per_part`` turn numbers.

    Identical conversations have empty completions and a null ``fork_turn``. An unmatched one has an
    empty prompt. Duplicate rows are dropped; distinct rows sharing a turn number are compared as a
    unit, ordered by role and text. Null text defaults to empty, a null role to the template's
    ``missing_role`` and a null turn number to -1. Rows with a null ``conv_id`` are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    turns = _normalize_turns(chosen, True, template).unionByName(
        _normalize_turns(rejected, False, template)
    )
    turns = turns.withColumn("part", F.expr(f"turn div {turns_per_part}"))
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "role", "text", "is_chosen"))
    )
    parts = turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))

    def filter_turns(is_chosen: bool, after_divergence: bool) -> Column:
        def predicate(turn: Column) -> Column:
            has_diverged = F.coalesce(turn["turn"] >= F.col("fork_turn"), F.lit(False))
            return (turn["is_chosen"] == is_chosen) & (has_diverged == after_divergence)

        return F.filter("turns", predicate)

    split_turns = parts.join(
        _find_divergence_turns(turns), ["conv_id", "part"]
    ).withColumns(
        {
            "shared": filter_turns(True, False),
            "better": filter_turns(True, True),
            "worse": filter_turns(False, True),
        }
    )
    return split_turns.select(
        "conv_id",
        "part",
        "fork_turn",
        F.size("shared").alias("prompt_turns"),
        template.transcript(F.col("shared")).alias("prompt"),
        template.transcript(F.col("better")).alias("chosen"),
        template.loss_spans(F.col("better")).alias("chosen_mask"),
        template.transcript(F.col("worse")).alias("rejected"),
        template.loss_spans(F.col("worse")).alias("rejected_mask"),
    )


def _normalize_turns(
    conversations: DataFrame, is_chosen: bool, template: ChatTemplate
) -> DataFrame:
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _find_divergence_turns(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, part, fork_turn)``, comparing digests so text is shuffled only once."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    part_diffs = materialize(
        turns.groupBy("conv_id", "part", "turn", "role", digest)
        .agg(F.expr("min(is_chosen) = max(is_chosen) AS is_one_sided"))
        .groupBy("conv_id", "part")
        .agg(F.expr("min(turn) FILTER (WHERE is_one_sided) AS first_difference"))
    )
    divergences = part_diffs.groupBy("conv_id").agg(
        F.min("first_difference").alias("fork_turn")
    )
    return skew_aware_join(
        part_diffs.select("conv_id", "part"), divergences, ["conv_id"]
    )
