"""Hitting probabilities for Markov chains defined by transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.joins import having, null_safe_join, lacking
from tidemart.session import materialize

SMALL_CHAIN_MAX_TRANSITIONS = 2000
CHECKPOINT_INTERVAL = 5

_STATE_KEY = ("chain", "state")


def compute_hitting_probabilities(
    transitions: DataFrame,
    goal_state: str,
    steps: int,
    small_chain: int = SMALL_CHAIN_MAX_TRANSITIONS,
) -> DataFrame:
    """Compute the probability of reaching `goal_state` within `steps` transitions.

    Returns one row per `chain` and `state`, with its total `weight` and the probability in `chance`.
    `transitions` has one row per chain, state and `target` with a `weight`; a null target terminates the walk.
    Chains with at most `small_chain` transitions are iterated within a single row. Larger ones need one join per step.
    """
    transitions = materialize(transitions)
    totals = transitions.groupBy(*_STATE_KEY).agg(F.sum("weight").alias("total"))
    transition_probs = null_safe_join(transitions, totals, _STATE_KEY).selectExpr(
        *_STATE_KEY, "total", "target", "weight / total AS share"
    )
    transition_probs = transition_probs.withColumn(
        "is_goal", F.col("state") == goal_state
    )

    large_chains = materialize(
        transitions.groupBy("chain").count().filter(F.col("count") > small_chain)
    )
    hitting_probs = _iterate_in_row(
        lacking(transition_probs, large_chains, ["chain"]), steps
    )
    if not large_chains.isEmpty():
        hitting_probs = hitting_probs.unionByName(
            _iterate_by_joins(
                materialize(having(transition_probs, large_chains, ["chain"])), steps
            )
        )
    return hitting_probs.withColumnRenamed("total", "weight")


def _iterate_in_row(transition_probs: DataFrame, steps: int) -> DataFrame:
    states = transition_probs.groupBy(*_STATE_KEY, "total", "is_goal").agg(
        F.expr("collect_list(struct(target, share)) AS exits")
    )
    chains = states.groupBy("chain").agg(
        F.expr("collect_list(struct(state, total, is_goal, exits)) AS states")
    )
    solved_chains = chains.selectExpr(
        "chain",
        "states",
        f"""aggregate(
            array_repeat(0, {steps}),
            map_from_arrays(states.state, transform(states, s -> double(s.is_goal))),
            (chance, step) -> map_from_arrays(states.state, transform(states, s -> IF(s.is_goal, 1D,
                aggregate(s.exits, 0D, (sum, exit) -> sum + exit.share * coalesce(chance[exit.target], 0D)))))
        ) AS chances""",
    )
    return solved_chains.selectExpr(
        "chain",
        "inline(transform(states, s -> struct(s.state, s.total, chances[s.state] AS chance)))",
    )


def _iterate_by_joins(transition_probs: DataFrame, steps: int) -> DataFrame:
    hitting_probs = transition_probs.selectExpr(
        *_STATE_KEY, "total", "double(is_goal) AS chance"
    ).distinct()
    updated_prob = F.expr(
        "IF(is_goal, 1D, coalesce(sum(share * chance), 0D)) AS chance"
    )
    for step in range(1, steps + 1):
        with_target_probs = null_safe_join(
            transition_probs,
            hitting_probs.selectExpr("chain", "state AS target", "chance"),
            ["chain", "target"],
            "left",
        )
        hitting_probs = (
            with_target_probs.groupBy(*_STATE_KEY, "total", "is_goal")
            .agg(updated_prob)
            .drop("is_goal")
        )
        if step % CHECKPOINT_INTERVAL == 0:
            hitting_probs = materialize(hitting_probs)
    return hitting_probs
