"""Service areas as taxis really move: groups of zones that trips seldom leave."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most zones that are grouped; their flows have at most the square of this many rows.
MAX_ZONES = 4000


class _Groups:
    """Zones in groups, with the score of the grouping in whole numbers.

    The score of a group is its share of trips that stay inside, less the square of its share
    of all trip ends.  Four times the squared number of trips makes it a whole number, so
    results are the same for any order of the rows.
    """

    def __init__(self, flows: dict[tuple[int, int], int], group_of: dict[int, int]):
        self.trips, self.group_of = sum(flows.values()), dict(group_of)
        self.near: dict[int, dict[int, int]] = {zone: defaultdict(int) for zone in group_of}
        self.ends: dict[int, int] = defaultdict(int)
        self.stay = 0
        for (a, b), n in flows.items():
            self.ends[a] += n
            self.ends[b] += n
            self.stay += n * (self.group_of[a] == self.group_of[b])
            if a != b:
                self.near[a][b] += n
                self.near[b][a] += n
        self.total: dict[int, int] = defaultdict(int)
        for zone, group in self.group_of.items():
            self.total[group] += self.ends[zone]

    def score(self) -> int:
        return 4 * self.trips * self.stay - sum(x * x for x in self.total.values())

    def settle(self) -> _Groups:
        """Move single zones to the group that raises the score most, until no move raises it."""
        moved = True
        while moved:
            moved = False
            for zone in sorted(self.group_of):
                own, ends = self.group_of[zone], self.ends[zone]
                links: dict[int, int] = defaultdict(int)
                for other, n in self.near[zone].items():
                    links[self.group_of[other]] += n
                self.total[own] -= ends
                alone = own if not self.total[own] else min(set(range(len(self.total) + 1)) - {g for g, x in self.total.items() if x})
                links[own] += 0
                links[alone] += 0
                worth = {group: 4 * self.trips * n - 2 * ends * self.total[group] for group, n in links.items()}
                best = min(worth, key=lambda group: (-worth[group], group != own, group))
                self.total[best] += ends
                if best != own:
                    self.group_of[zone], moved = best, True
                    self.stay += links[best] - links[own]
        return self


def zone_communities(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """The group of each zone that trips use, named after its smallest zone code.

    Trips meet as flows between zones, which the square of the number of zones bounds.
    From the boroughs, and from every zone by itself, single zones move as long as that
    helps; the better result counts.  So it is never worse than the boroughs.
    """
    pairs = silver.groupBy("PU_LocID", "DO_LocID").count()
    flows = {(r[0], r[1]): r[2] for r in pairs.limit(MAX_ZONES**2 + 1).collect()}
    used = sorted({zone for pair in flows for zone in pair})
    if len(used) > MAX_ZONES:
        raise ValueError(f"{len(used)} zones are over the limit of {MAX_ZONES}")
    named = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))
    borough = {r["location_id"]: r["borough"] for r in named.where(F.col("location_id").isin(used)).collect()}
    numbers = {name: i for i, name in enumerate(sorted(set(borough.values())))}
    starts = [{zone: numbers[borough[zone]] for zone in used}, {zone: i for i, zone in enumerate(used)}]
    best = max((_Groups(flows, start).settle() for start in starts), key=_Groups.score)
    smallest: dict[int, int] = {}
    for zone in used:
        smallest.setdefault(best.group_of[zone], zone)
    rows = [(zone, smallest[best.group_of[zone]]) for zone in used]
    return silver.sparkSession.createDataFrame(rows, "location_id int, community int").join(named, "location_id").select("location_id", "zone", "community")
