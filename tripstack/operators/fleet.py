"""How the fleet is used: taxis on the road, rides to share, where to start a shift, waits and drive times.

All of these take silver rows.  Trips are reduced to distinct moments or zone pairs before
any window or iteration runs, so a busy route or hour never meets as raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions import cents, instant_wall_clock, wall_clock_instant
from tripstack.operators.cleaning import MAX_BROADCAST_ROWS, bounded_broadcast
from tripstack.operators.quantiles import exact_median, median_of_counts
from tripstack.session import stored

HOUR = 3_600_000_000  # microseconds
#: Largest gap between the pickups of two trips that could share a taxi, in microseconds.
SHARING_GAP = 600_000_000
#: Passengers that one taxi takes.
SEATS = 6


def _micros(time: str) -> Column:
    return F.unix_micros(wall_clock_instant(time))


def taxis_in_use(silver: DataFrame) -> DataFrame:
    """Largest number of occupied taxis, and occupied hours, per clock hour with any.

    A trip occupies a taxi from its pickup up to, not including, its dropoff; a trip_id
    counts once.  Pickups and dropoffs become one net change per moment, at most 3,600 an
    hour as meters record whole seconds.  The running count within an hour then starts from
    the hours before, which are as few as the calendar has.
    """
    trips = silver.select("trip_id", _micros("tpep_pickup_datetime").alias("start"), _micros("tpep_dropoff_datetime").alias("end"))
    moves = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = trips.distinct().select(F.inline(moves)).groupBy("at").agg(F.sum("change").alias("change"))

    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    hours = changes.withColumn("so_far", so_far).groupBy("hour").agg(
        F.sum("change").alias("change"),
        F.sum(F.col("change") * ((F.col("hour") + 1) * HOUR - F.col("at"))).alias("time"),
        # Until the first change of the hour, the count is that of the hours before.
        F.greatest(F.max("so_far"), F.when(F.min("at") > F.col("hour") * HOUR, F.lit(0))).alias("rise"),
    )
    by_hour = Window.orderBy("hour")
    before = F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumns({"before": before, "next": F.lead("hour").over(by_hour)})

    after = F.col("before") + F.col("change")
    unchanged = F.when((after > 0) & (F.col("next") > F.col("hour") + 1), F.sequence(F.col("hour") + 1, F.col("next") - 1))
    changed = F.struct("hour", (F.col("before") + F.col("rise")).alias("peak"), (F.col("before") * HOUR + F.col("time")).alias("time"))
    same = F.transform(unchanged, lambda h: F.struct(h.alias("hour"), after.alias("peak"), (after * HOUR).alias("time")))
    rows = hours.select(F.inline(F.concat(F.array(changed), F.coalesce(same, F.array()))))
    return rows.where("peak > 0").select(
        instant_wall_clock(F.timestamp_micros(F.col("hour") * HOUR)).alias("hour_start"),
        F.col("peak").alias("peak_taxis"),
        (F.col("time") / HOUR).alias("taxi_hours"),
    )


def shared_ride_potential(silver: DataFrame) -> DataFrame:
    """Trips per zone pair, and those that could have shared a taxi with another one.

    Two trips can share if they start within ten minutes of each other on the same route
    and their passengers fit in one taxi; a trip_id counts once.  Trips are counted per
    moment and passengers, and every ten minutes of a route form a group that also sees its
    neighbours, so a group stays small however busy the route is.

    Of two trips that fit together, one takes at most half the seats.  So a trip of at most
    half the seats has a partner if there is another such trip or a larger one that fits, and
    a larger trip if the smallest of the others fits.
    """
    pair = ["PU_LocID", "DO_LocID"]
    trips = silver.select("trip_id", *pair, _micros("tpep_pickup_datetime").alias("at"), "passenger_count").distinct()
    counts = trips.groupBy(*pair, "at", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))

    slot = F.floor(F.col("at") / SHARING_GAP)
    seen = counts.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("slot", slot + F.col("step"))
    near = Window.partitionBy(*pair, "slot").orderBy("at").rangeBetween(-SHARING_GAP, SHARING_GAP)
    party, small = F.col("passenger_count"), F.col("passenger_count") * 2 <= SEATS
    seen = seen.withColumns({
        "small_trips": F.sum(F.when(small, F.col("trips"))).over(near),
        "least_small": F.min(F.when(small, party)).over(near),
        "least_large": F.min(F.when(~small, party)).over(near),
    })
    fits = F.when(small, (F.col("small_trips") > 1) | F.coalesce(party + F.col("least_large") <= SEATS, F.lit(False)))
    fits = F.coalesce(fits.otherwise(party + F.col("least_small") <= SEATS), F.lit(False))
    return seen.where("step = 0").groupBy(*pair).agg(
        F.sum("trips").alias("trips"), F.sum(F.when(fits, F.col("trips")).otherwise(0)).alias("shareable_trips")
    )


def zone_shift_value(silver: DataFrame, zones: DataFrame, trips: int = 10) -> DataFrame:
    """Expected fares and hours of the next ``trips`` trips of a driver who starts in a zone.

    Each trip is any of those that start where the driver is, equally likely, and the next
    one starts where it ends; where none starts, the shift is over.  The expectation over n
    trips is that of one trip plus that over n - 1 trips from its destination, so ``trips``
    joins over the zone pairs give it exactly.
    """
    time = _micros("tpep_dropoff_datetime") - _micros("tpep_pickup_datetime")
    pairs = stored(silver.groupBy(F.col("PU_LocID").alias("zone_id"), F.col("DO_LocID").alias("next_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents("fare_amount")).alias("cents"), F.sum(time).alias("micros")
    ), "zone_pairs")
    few = pairs.select("zone_id").distinct().count() <= MAX_BROADCAST_ROWS

    def one_more(value: DataFrame | None) -> DataFrame:
        fare, hours = F.col("cents") / 100, F.col("micros") / HOUR
        steps = pairs
        if value is not None:
            value = value.withColumnRenamed("zone_id", "next_id")
            steps = pairs.join(F.broadcast(value) if few else value, "next_id", "left")
            fare += F.col("trips") * F.coalesce("fare", F.lit(0))
            hours += F.col("trips") * F.coalesce("hours", F.lit(0))
        total = F.sum("trips")
        return steps.groupBy("zone_id").agg((F.sum(fare) / total).alias("fare"), (F.sum(hours) / total).alias("hours"))

    value = None
    for _ in range(trips):
        value = one_more(value)
    names = zones.select(F.col("LocationID").alias("zone_id"), F.col("Zone").alias("zone"))
    return value.join(names, "zone_id").select(
        F.col("zone_id").alias("location_id"), "zone", F.col("fare").alias("expected_fare"),
        F.col("hours").alias("expected_hours"), (F.col("fare") / F.col("hours")).alias("fare_per_hour"),
    )


def zone_idle_time(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Time from the last dropoff in a zone to each pickup there, as a median per hour of day.

    A trip_id counts once.  Trips become one row per zone and moment, so a day of a zone has at
    most as many rows as seconds, however busy it is.  Each day is walked by itself; a
    pickup before the day's first dropoff takes the last one of the days before, found among
    one row per zone and day.
    """
    trips = silver.select("trip_id", "PU_LocID", "DO_LocID", _micros("tpep_pickup_datetime").alias("start"), _micros("tpep_dropoff_datetime").alias("end"))
    ends = F.array(
        F.struct(F.col("PU_LocID").alias("location_id"), F.col("start").alias("at"), F.lit(1).alias("pickups")),
        F.struct(F.col("DO_LocID").alias("location_id"), F.col("end").alias("at"), F.lit(0).alias("pickups")),
    )
    moments = trips.distinct().select(F.inline(ends)).groupBy("location_id", "at").agg(
        F.sum("pickups").alias("trips"), F.max(F.when(F.col("pickups") == 0, F.col("at"))).alias("dropoff")
    ).withColumn("day", F.floor(F.col("at") / (24 * HOUR)))
    moments = stored(moments, "zone_moments")

    earlier = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("location_id", "day").agg(F.max("dropoff").alias("last")).withColumn("before", F.max("last").over(earlier))
    so_far = Window.partitionBy("location_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    seen = moments.withColumn("dropoff", F.max("dropoff").over(so_far)).where("trips > 0").join(days.drop("last"), ["location_id", "day"])

    idle = (F.col("at") - F.coalesce("dropoff", "before")) / 1_000_000
    waits = seen.select("location_id", F.hour(instant_wall_clock(F.timestamp_micros("at"))).alias("pickup_hour"), idle.alias("idle"), "trips")
    key = ["location_id", "pickup_hour"]
    waits = waits.groupBy(*key, "idle").agg(F.sum("trips").alias("trips"))
    counts = waits.groupBy(*key).agg(F.sum("trips").alias("trips"), F.sum(F.when(F.col("idle").isNull(), F.col("trips")).otherwise(0)).alias("without_dropoff"))
    medians = median_of_counts(waits, key, "idle", "trips", "median_idle_seconds").drop("n")
    names = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"))
    return counts.join(medians, key, "left").join(names, "location_id").select(*key, "zone", "trips", "without_dropoff", "median_idle_seconds")


def zone_travel_times(silver: DataFrame) -> DataFrame:
    """Fastest drive time between any two zones, straight or by way of others.

    A direct drive takes the median time of the trips that went so.  Joining routes with
    routes doubles how many drives one may have.  After the first time, one of the two must be
    new or faster than before, and the search ends when none is.
    After the medians, the work depends on the number of zones alone.
    """
    seconds = (_micros("tpep_dropoff_datetime") - _micros("tpep_pickup_datetime")) / 1_000_000
    trips = silver.where("PU_LocID <> DO_LocID").select(F.col("PU_LocID").alias("from_id"), F.col("DO_LocID").alias("to_id"), seconds.alias("s"))
    direct = stored(exact_median(trips, ["from_id", "to_id"], "s", "direct_seconds").drop("n"), "direct_times")
    # Few routes would come in one task, though each is joined with hundreds.
    tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = direct.select("from_id", "to_id", F.col("direct_seconds").alias("seconds"), F.lit(True).alias("faster"))
    while (changed := best.where("faster")).count():
        def joined(first: DataFrame, second: DataFrame) -> DataFrame:
            onward = bounded_broadcast(second.select(F.col("from_id").alias("to_id"), F.col("to_id").alias("end_id"), F.col("seconds").alias("more")))
            longer = first.repartition(tasks, "from_id").join(onward, "to_id").where("from_id <> end_id")
            return longer.select("from_id", F.col("end_id").alias("to_id"), (F.col("seconds") + F.col("more")).alias("seconds"), F.lit(None).cast("double").alias("before"))

        routes = best.select("from_id", "to_id", "seconds", F.col("seconds").alias("before"))
        routes = routes.union(joined(changed, best)).union(joined(best.where("NOT faster"), changed))
        least, before = F.min("seconds"), F.min("before")
        faster = F.coalesce(least < before, F.lit(True)).alias("faster")
        best = stored(routes.groupBy("from_id", "to_id").agg(least.alias("seconds"), faster), "travel_times")
    return best.join(direct, ["from_id", "to_id"], "left").select("from_id", "to_id", "direct_seconds", "seconds")


# Reference SQL (DuckDB, over the silver CTE).
ZONE_IDLE_TIME_SQL = """
WITH trip AS (
    SELECT DISTINCT trip_id, PU_LocID, DO_LocID, pickup_hour, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dropoff
    FROM silver
), wait AS (
    SELECT p.PU_LocID, p.pickup_hour, (epoch_us(p.pu) - epoch_us(d.dropoff)) / 1e6 AS idle
    FROM trip p ASOF LEFT JOIN trip d ON p.PU_LocID = d.DO_LocID AND p.pu >= d.dropoff
)
SELECT PU_LocID AS location_id, pickup_hour, Zone AS zone, count(*) AS trips, count(*) - count(idle) AS without_dropoff,
       median(idle) AS median_idle_seconds
FROM wait JOIN taxi_zones ON LocationID = PU_LocID GROUP BY PU_LocID, pickup_hour, Zone
"""

TAXIS_IN_USE_SQL = """
WITH trip AS (
    SELECT DISTINCT trip_id, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dropoff FROM silver
), touched AS (
    SELECT pu, dropoff, unnest(generate_series(date_trunc('hour', pu), dropoff - INTERVAL 1 MICROSECOND,
                                               INTERVAL 1 HOUR)) AS hour_start
    FROM trip
), part AS (
    SELECT hour_start, greatest(pu, hour_start) AS s, least(dropoff, hour_start + INTERVAL 1 HOUR) AS e FROM touched
), change AS (
    SELECT hour_start, s AS moment, 1 AS n FROM part UNION ALL SELECT hour_start, e, -1 FROM part
), running AS (
    SELECT hour_start, sum(sum(n)) OVER (PARTITION BY hour_start ORDER BY moment) AS taxis
    FROM change GROUP BY hour_start, moment
), peak AS (
    SELECT hour_start, CAST(max(taxis) AS BIGINT) AS peak_taxis FROM running GROUP BY hour_start
)
SELECT hour_start, peak_taxis, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS taxi_hours
FROM part JOIN peak USING (hour_start) GROUP BY hour_start, peak_taxis
"""

SHARED_RIDE_POTENTIAL_SQL = """
WITH trip AS (
    SELECT DISTINCT trip_id, PU_LocID, DO_LocID, tpep_pickup_datetime AS pu, passenger_count AS party FROM silver
), shared AS (
    SELECT DISTINCT a.trip_id FROM trip a JOIN trip b
      ON a.PU_LocID = b.PU_LocID AND a.DO_LocID = b.DO_LocID AND a.trip_id <> b.trip_id
     AND b.pu BETWEEN a.pu - INTERVAL 10 MINUTE AND a.pu + INTERVAL 10 MINUTE AND a.party + b.party <= 6
)
SELECT PU_LocID, DO_LocID, count(*) AS trips, count(shared.trip_id) AS shareable_trips
FROM trip LEFT JOIN shared USING (trip_id) GROUP BY PU_LocID, DO_LocID
"""

ZONE_SHIFT_VALUE_SQL = """
SELECT * FROM (WITH RECURSIVE pair AS (
    SELECT PU_LocID AS a, DO_LocID AS b, count(*) AS n, sum(fare_amount) AS fare,
           sum(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3.6e9 AS hours
    FROM silver GROUP BY a, b
), value AS (
    SELECT 0 AS k, a, 0.0::DOUBLE AS fare, 0.0::DOUBLE AS hours FROM (SELECT DISTINCT a FROM pair)
    UNION ALL
    SELECT any_value(p.k) + 1, p.a, sum(p.fare + p.n * coalesce(v.fare, 0)) / sum(p.n),
           sum(p.hours + p.n * coalesce(v.hours, 0)) / sum(p.n)
    FROM (SELECT pair.*, s.k FROM pair, (SELECT max(k) AS k FROM value) s WHERE s.k < 10) p
    LEFT JOIN value v ON v.a = p.b
    GROUP BY p.a
)
SELECT value.a AS location_id, Zone AS zone, fare AS expected_fare, hours AS expected_hours,
       fare / hours AS fare_per_hour
FROM value JOIN taxi_zones ON LocationID = value.a WHERE k = 10)
"""
