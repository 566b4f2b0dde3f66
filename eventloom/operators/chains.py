"""Resolve chains of parent links by pointer jumping, in O(log depth) iterations."""

from pyspark.sql import DataFrame

from eventloom.sources.scratch import ScratchSpace


def resolve_chains(
    edges: DataFrame, combine_expr: str, scratch: ScratchSpace
) -> DataFrame:
    """Return `(node, trail)` for each node whose chain reaches a terminal node.

    `edges` has one row per `node`, with a terminal flag `is_end`, the `next` node if it is not
    terminal, and its initial path value `trail`. `combine_expr` merges the values of two adjacent
    path segments, `far` and `trail`.

    Each iteration points every node at its successor's successor. If an iteration resolves no new
    node, no longer chain exists and the remaining nodes lead into a cycle.
    """
    state = scratch.keep(edges.filter("is_end OR next IS NOT NULL"))
    while True:
        successors = state.selectExpr(
            "node AS next", "next AS beyond", "trail AS far", "is_end AS arrives"
        )
        advanced = (
            state.filter("NOT is_end")
            .join(successors, "next")
            .selectExpr(
                "node",
                "beyond AS next",
                f"{combine_expr} AS trail",
                "arrives AS is_end",
            )
        )
        resolved = state.filter("is_end").select(*advanced.columns)
        state = scratch.keep(
            advanced.selectExpr("*", "is_end AS is_new").union(
                resolved.selectExpr("*", "false")
            )
        )
        if state.filter("is_new").isEmpty() or state.filter("NOT is_end").isEmpty():
            return state.filter("is_end").select("node", "trail")
