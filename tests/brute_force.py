"""Pure Python reference implementations of the iterative operators."""

from collections import Counter


def least_members(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _out_weights(weights: dict[tuple, int]) -> Counter:
    totals = Counter()
    for (source, _), weight in weights.items():
        totals[source] += weight
    return totals


def page_rank(nodes, weights: dict[tuple, int], iterations: int) -> dict:
    totals = _out_weights(weights)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        inflow = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if node not in totals) / len(nodes),
        )
        for (source, target), weight in weights.items():
            inflow[target] += scores[source] * weight / totals[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return scores


def absorption_probabilities(
    weights: dict[tuple, int], absorbing_state: str, steps: int
) -> list[tuple]:
    """Return each state with its total outgoing weight and its probability of absorption within `steps` steps."""
    totals = _out_weights(weights)
    probs = {state: float(state == absorbing_state) for state in totals}
    for _ in range(steps):
        next_probs = dict.fromkeys(totals, 0.0)
        for (state, target), weight in weights.items():
            next_probs[state] += weight / totals[state] * probs.get(target, 0.0)
        probs = {
            state: 1.0 if state == absorbing_state else next_probs[state]
            for state in totals
        }
    return [(state, totals[state], probs[state]) for state in totals]
