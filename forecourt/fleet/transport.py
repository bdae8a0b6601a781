"""Min-cost flow solver for the transportation problem of moving vehicles of one class between branches."""

from math import inf

import pandas as pd

Lane = tuple[int, int]


def load_lanes(lanes: pd.DataFrame) -> pd.DataFrame:
    """Add a ``units`` column with the flow per lane that meets the most demand at minimum cost.

    The input has one row per lane, with its unit cost (``price``), origin supply (``spare``) and destination
    demand (``need``). The solution is optimal: it uses successive shortest paths on the residual network.
    """
    lanes = lanes.sort_values(["origin_id", "destination_id"])
    spare = dict(zip(lanes.origin_id, lanes.spare))
    need = dict(zip(lanes.destination_id, lanes.need))
    lane_costs = dict(zip(zip(lanes.origin_id, lanes.destination_id), lanes.price))
    units = dict.fromkeys(lane_costs, 0)
    while path := _find_min_cost_path(spare, need, lane_costs, units):
        forward_lanes, reverse_lanes = list(zip(path[::2], path[1::2])), list(
            zip(path[2::2], path[1::2])
        )
        path_flow = min(
            spare[path[0]], need[path[-1]], *[units[lane] for lane in reverse_lanes]
        )
        spare[path[0]] -= path_flow
        need[path[-1]] -= path_flow
        for lane in forward_lanes:
            units[lane] += path_flow
        for lane in reverse_lanes:
            units[lane] -= path_flow
    return lanes.assign(units=list(units.values()))


def _find_min_cost_path(
    spare: dict[int, int],
    need: dict[int, int],
    lane_costs: dict[Lane, int],
    units: dict[Lane, int],
) -> list[int]:
    """Return the branch IDs on the cheapest augmenting path from supply to demand, or an empty list if none exists.

    Uses Bellman-Ford, since each lane with flow adds a reverse edge with negated cost.
    """
    edges = [
        (origin, destination, cost)
        for (origin, destination), cost in lane_costs.items()
    ]
    edges += [(end, start, -cost) for start, end, cost in edges if units[start, end]]
    path_costs = {origin: 0 for origin, remaining in spare.items() if remaining}
    paths = {origin: [origin] for origin in path_costs}
    improved = True
    while improved:
        improved = False
        for start, end, cost in edges:
            if path_costs.get(start, inf) + cost < path_costs.get(end, inf):
                path_costs[end], paths[end], improved = (
                    path_costs[start] + cost,
                    [*paths[start], end],
                    True,
                )
    reachable_sinks = [
        destination
        for destination, remaining in need.items()
        if remaining and destination in path_costs
    ]
    return paths[min(reachable_sinks, key=path_costs.get)] if reachable_sinks else []
