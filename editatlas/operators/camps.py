"""Split each page's mutually reverting editors into two camps using local search for max-cut.

Editors switch camps until none has more reverts within their camp than across camps. Every switch
increases the cut weight, so the search converges to a local maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import skew_aware_join
from editatlas.runtime import materialize, materialize_with_metrics

_EDITOR_KEYS = [*PAGE_KEYS, "editor"]
_OPPONENT_KEYS = [*PAGE_KEYS, "opponent"]


def conflict_camps(mutual_pairs: DataFrame) -> DataFrame:
    """Return each editor's ``camp`` (0 or 1) with their total and cross-camp revert counts.

    ``mutual_pairs`` is the output of ``mutual_reverts``. A page's first editor by name is in camp 0.
    Many editors can switch per iteration, but never two opponents in the same camp.
    Iterations use sort-merge joins, since a broadcast would collect editors on the driver each time.
    """
    both_directions = (
        "stack(2, editor_a, editor_b, editor_b, editor_a) AS (editor, opponent)"
    )
    edges = materialize(
        mutual_pairs.selectExpr(*PAGE_KEYS, both_directions, "num_reverts")
    )

    def join_endpoints(editors: DataFrame, *columns: str) -> DataFrame:
        opponent_columns = [f"{name} AS their_{name}" for name in columns]
        return edges.join(
            editors.select(*_EDITOR_KEYS, *columns).hint("merge"), _EDITOR_KEYS
        ).join(
            editors.selectExpr(
                *PAGE_KEYS, "editor AS opponent", *opponent_columns
            ).hint("merge"),
            _OPPONENT_KEYS,
        )

    camps = edges.selectExpr(*_EDITOR_KEYS, "pmod(hash(editor), 2) AS camp").distinct()
    while True:
        editor_stats, metrics = materialize_with_metrics(
            join_endpoints(materialize(camps), "camp")
            .groupBy(*_EDITOR_KEYS, "camp")
            .agg(
                F.expr("sum(num_reverts) AS num_reverts"),
                F.expr("sum(if(camp != their_camp, num_reverts, 0)) AS reverts_across"),
            )
            .selectExpr("*", "num_reverts - 2 * reverts_across AS gain"),
            editors="count_if(gain > 0)",
        )
        if not metrics["editors"]:
            break
        candidates = editor_stats.filter("gain > 0").selectExpr(
            "*", "struct(gain, hash(editor) AS lot, editor) AS claim"
        )
        lower_priority = join_endpoints(candidates, "camp", "claim").filter(
            "camp = their_camp AND claim < their_claim"
        )
        deferred = lower_priority.selectExpr(*_EDITOR_KEYS, "true AS waits").distinct()
        camps = editor_stats.join(
            deferred.hint("merge"), _EDITOR_KEYS, "left"
        ).selectExpr(
            *_EDITOR_KEYS, "if(gain > 0 AND waits IS NULL, 1 - camp, camp) AS camp"
        )
    first_editor_camps = editor_stats.groupBy(*PAGE_KEYS).agg(
        F.expr("min_by(camp, editor) AS first_camp")
    )
    return skew_aware_join(editor_stats, first_editor_camps, PAGE_KEYS).selectExpr(
        *_EDITOR_KEYS, "num_reverts", "camp ^ first_camp AS camp", "reverts_across"
    )
