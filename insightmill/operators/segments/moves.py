"""One step of community detection by local moves, implemented with joins and running sums.

Each vertex *proposes* a move to its highest-gain segment. Applying all proposals at once would make neighbours swap
segments indefinitely and would flood small segments, which the gain favours. Each proposal is therefore queued at both
its source and target segment. The first proposal in a queue determines whether the segment loses or gains vertices in
this step. A proposal is accepted if its direction matches the head of both queues and it is still beneficial after
accounting for the proposals ahead of it. The highest-priority proposal heads both of its queues, so every step with a
proposal makes at least one move.

The *state* has one row per vertex: ``id``, ``degree``, ``reach`` (its number of arcs in ``offers``), ``segment``,
``turn`` (the next step), ``moved_in`` (the step of its last move) and, when traits are used, its unit ``vector``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from insightmill.functions.vectors import dot, vector_sum
from insightmill.operators.graph.arc_table import ArcTable

# A vertex moves at most once per sweep; the second step handles vertices that were deferred or affected by other moves.
STEPS_PER_SWEEP = 2
# A segment with more potential proposals is salted into several lanes, each extrapolated to the whole queue.
PROPOSALS_PER_LANE = 200_000

# Well above the floating-point rounding error of a cosine similarity.
_COSINE_TOLERANCE = 1e-5


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join. A broadcast join would send the data through the driver at every step."""
    return df.hint("shuffle_hash")


@dataclass(frozen=True)
class MoveRule:
    """Scores and prioritises moves. Each arc in ``offers`` makes its source's segment a candidate for its destination.

    When traits are used, each arc has the ``cosine`` similarity of its endpoints, and endpoint pairs are unique.
    """

    offers: ArcTable
    alpha: float
    width: int
    total_degree: int
    seed: int

    def _gain(
        self,
        degree_sum: str = "degree_sum",
        cosines: str = "cosines",
        size: str = "size",
    ) -> str:
        total_degree = max(self.total_degree, 1)
        link_gain = f"(links - double(degree) * ({degree_sum}) / {total_degree}) / {total_degree}"
        return f"{self.alpha}D * ({link_gain}) + {1 - self.alpha}D * ({cosines}) / pow({size}, 2)"

    def totals(self, state: DataFrame) -> DataFrame:
        """Aggregate ``size``, ``degree_sum``, ``lanes`` and, when traits are used, vector ``sum`` per ``segment``."""
        agg_exprs = [
            "count(*) AS size",
            "sum(degree) AS degree_sum",
            f"ceil(sum(reach) / {PROPOSALS_PER_LANE}) AS lanes",
        ]
        trait_aggs = (
            [vector_sum("vector", self.width).alias("sum")] if self.alpha < 1 else []
        )
        return state.groupBy("segment").agg(*map(expr, agg_exprs), *trait_aggs)

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Prune candidates that cannot be a vertex's best, keeping its current segment only if the vertex might move.

        ``known`` is the sum of cosines with the ``seen`` (adjacent) members of a segment; the rest lie in [-1, 1].
        """
        error_bound = f"(size - seen + size * {_COSINE_TOLERANCE})"
        min_gain, max_gain = (
            self._gain(cosines=f"known {sign} {error_bound}") for sign in "-+"
        )
        is_viable = f"segment != own AND {max_gain} > 0 AND {max_gain} >= max({min_gain}) OVER (PARTITION BY id)"
        pruned = candidates.withColumn("could_win", expr(is_viable)).filter(
            "could_win OR segment = own"
        )
        pruned = pruned.withColumn(
            "could_move", expr("max(could_win) OVER (PARTITION BY id)")
        )
        return pruned.filter("could_move")

    def wishes(self, state: DataFrame, totals: DataFrame) -> DataFrame:
        """Return move proposals for eligible vertices, with ``precedence`` and ``home`` and ``target`` statistics.

        Each vertex evaluates all of its candidate segments. The sum of its cosines with a segment's members equals one
        dot product with the sum of their vectors. Singletons take priority, then the least recently moved vertices.
        """
        scalar_totals = totals.drop("sum")
        vertex_cols = ["id", "own", "degree", "turn", "moved_in"]
        # Attach the totals before following the arcs, so messages are shuffled only once, by destination vertex.
        messages = self.offers.follow(
            _hint_shuffle_join(
                state.select("id", "segment").join(
                    _hint_shuffle_join(scalar_totals), "segment"
                )
            )
        )
        agg_exprs = [
            "sum(weight) AS links",
            *(["sum(cosine) AS known", "count(*) AS seen"] if self.alpha < 1 else []),
        ]
        eligible = state.filter(
            f"moved_in < turn - turn % {STEPS_PER_SWEEP}"
        ).withColumnRenamed("segment", "own")
        candidates = (
            messages.withColumnRenamed("dst", "id")
            .repartition("id")
            .join(_hint_shuffle_join(eligible.select(*vertex_cols)), "id")
            .groupBy(*vertex_cols, *scalar_totals.columns)
            .agg(*map(expr, agg_exprs))
            .withColumn("cosines", lit(0.0))
        )
        if self.alpha < 1:
            candidates = (
                self._contenders(candidates)
                .join(_hint_shuffle_join(eligible.select("id", "vector")), "id")
                .join(_hint_shuffle_join(totals.select("segment", "sum")), "segment")
                .withColumn("cosines", coalesce(dot("sum", "vector"), lit(0.0)))
            )
        stats_struct = "struct(segment, links, cosines, size, degree_sum, lanes)"
        return (
            candidates.groupBy("id", "degree", "turn", "moved_in")
            .agg(
                expr(
                    f"min(struct(-({self._gain()}) AS loss, {stats_struct} AS target)) AS best"
                ),
                expr(f"min(if(segment = own, {stats_struct}, NULL)) AS home"),
            )
            .filter("best.loss < 0 AND best.target.segment != home.segment")
            .selectExpr(
                "id",
                "degree",
                "home",
                "best.target",
                f"struct(home.size > 1, moved_in, xxhash64({self.seed}L, id, turn), id) AS precedence",
            )
        )

    def granted(self, proposals: DataFrame) -> DataFrame:
        """Return the ``id`` and ``target`` of the proposals that can be applied together."""
        queue_window = "OVER (PARTITION BY segment, lane ORDER BY precedence ROWS UNBOUNDED PRECEDING)"
        move_gain = self._gain("degree_sum + degrees_ahead", size="size + ahead")
        remaining_size = "greatest(size - ahead, 1)"
        stay_gain = self._gain(
            "greatest(degree_sum - degrees_ahead, degree)",
            f"least(cosines, {remaining_size})",
            remaining_size,
        )
        return (
            proposals.selectExpr(
                "id",
                "degree",
                "precedence",
                "target.segment AS target",
                "inline(array(home, target))",
            )
            .selectExpr(
                "*",
                "segment = target AS joins",
                "pmod(xxhash64(precedence), lanes) AS lane",
            )
            .selectExpr("*", f"joins = first(joins) {queue_window} AS agrees")
            .filter("agrees")
            .selectExpr(
                "*",
                f"lanes * (count(*) {queue_window} - 1) AS ahead",
                f"lanes * (sum(degree) {queue_window} - degree) AS degrees_ahead",
            )
            .groupBy("id", "target")
            .agg(
                expr(f"max(if(joins, {move_gain}, NULL)) AS going"),
                expr(f"max(if(joins, NULL, {stay_gain})) AS staying"),
            )
            .filter("going > 0 AND going >= staying")
            .select("id", "target")
        )

    def next_state(self, state: DataFrame, totals: DataFrame) -> DataFrame:
        """Apply one step of accepted moves and return the updated state."""
        updates = {
            "segment": coalesce("target", "segment"),
            "moved_in": expr("if(target IS NULL, moved_in, turn)"),
            "turn": col("turn") + 1,
        }
        accepted_moves = _hint_shuffle_join(self.granted(self.wishes(state, totals)))
        return (
            state.join(accepted_moves, "id", "left").withColumns(updates).drop("target")
        )
