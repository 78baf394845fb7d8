"""Fair comparisons and predictions: several metrics, route-adjusted delays, late aircraft, late flights."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import completed
from tarmac.operators.measures import LATE_MINUTES, delay_measures
from tarmac.operators.percentiles import delay_values
from tarmac.operators.rankings import rank_all, top_n_per_group
from tarmac.session import run_dir
from tarmac.sources import store
from tarmac.sources.master import airport_versions
from tarmac.sources.tables import flights as read_flights, read_table

ROUTE = ["origin_airport_id", "dest_airport_id"]
FLIGHT_KEY = ["year", "month", "day_of_month", "airline_id", "flight_number", *ROUTE, "crs_dep_time"]


def _metric_ranking(flights: DataFrame, ranking: str, item: str, within: list[str], delay: str,
                    n: int | None) -> DataFrame:
    """The best ``n`` items by mean, 95th percentile and late share, or all if None."""
    measures = delay_measures(flights, [*within, item], delay, metric="p95")
    # Delays are whole minutes, so a percentile has two decimals; rounding makes equal ones equal.
    metrics = {"mean": F.col("mean_delay"), "p95": F.round("p95_delay", 2), "late_share": F.col("late_share")}
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value"))
                                for name, value in metrics.items()]))
    long = measures.select(*within, item, "num_flights", values)
    order, group = [F.col("value").asc(), F.col(item).asc()], ["metric", *within]
    ranked = rank_all(long, order, within=group) if n is None else top_n_per_group(long, group, order, n)
    airports = [(F.col(c) if c in within else F.lit(None)).cast("int").alias(c) for c in ROUTE]
    return ranked.select(F.lit(ranking).alias("ranking"), "metric", *airports, F.col("rank").cast("int").alias("rank"),
                         F.col(item).cast("int").alias("item_id"), "num_flights", "value")


def carrier_metric_rankings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Carriers, weekdays, each airport's carriers and destinations and each route's carriers,
    ranked by mean delay, true 95th percentile and share of late flights."""
    flights = read_flights(spark, data_dir)
    origin = ["origin_airport_id"]
    return (_metric_ranking(flights, "carriers", "airline_id", [], "arr_delay", n)
            .unionByName(_metric_ranking(flights, "weekdays", "day_of_week", [], "arr_delay", None))
            .unionByName(_metric_ranking(flights, "origin_carriers", "airline_id", origin, "dep_delay", n))
            .unionByName(_metric_ranking(flights, "origin_destinations", "dest_airport_id", origin, "dep_delay", n))
            .unionByName(_metric_ranking(flights, "route_carriers", "airline_id", ROUTE, "arr_delay", n)))


def carrier_route_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines ranked by how much later they arrive than all airlines on the same routes.

    One aggregate per route and airline serves both the route means and the airlines.
    """
    route = Window.partitionBy(*ROUTE)
    per_route = (delay_values(read_flights(spark, data_dir)).groupBy(*ROUTE, "airline_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("arr_delay").alias("total"))
                 .withColumn("route_mean", F.sum("total").over(route) / F.sum("n").over(route)))
    carriers = per_route.groupBy("airline_id").agg(
        F.sum("n").alias("num_flights"), (F.sum("total") / F.sum("n")).alias("mean_delay"),
        (F.sum(F.col("n") * F.col("route_mean")) / F.sum("n")).alias("expected_delay"))
    # Adding zero turns a rounded -0.0 into 0.0.
    excess = F.round(F.col("mean_delay") - F.col("expected_delay"), 6) + F.lit(0.0)
    ranked = rank_all(carriers.withColumn("excess_delay", excess), [F.col("excess_delay").asc(), F.col("airline_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "airline_id", "num_flights", "mean_delay",
                         "expected_delay", "excess_delay")


def aircraft_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline, how often an aircraft that arrives late leaves late on its next flight of the day.

    Flights of an aircraft's day are numbered by departure time. Pairs of successive
    flights are counted from the totals of both sides, so repeated rows are never paired one by one.
    Rows are dealt out by aircraft and day once, which serves every step up to the pairs. The number of
    partitions is given, since merging them by size would put millions of these short rows into one task.
    """
    done = read_flights(spark, data_dir).where(completed())
    day = ["airline_id", "tail_number", "flight_date"]
    late_in, late_out = F.col("arr_delay") >= LATE_MINUTES, F.col("dep_delay") >= LATE_MINUTES
    legs = (done.where("tail_number != '' AND flight_date IS NOT NULL AND crs_dep_time IS NOT NULL")
            .select(*day, "crs_dep_time", *ROUTE, "arr_delay", "dep_delay")
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *day)
            .withColumn("step", F.dense_rank().over(Window.partitionBy(*day).orderBy("crs_dep_time"))))
    # Each flight arrives for the turn after its step, and leaves from the turn before it.
    sides = F.expr("""inline(array(
        named_struct('turn', step + 1, 'airport_id', dest_airport_id, 'arr_delay', arr_delay, 'dep_delay', NULL),
        named_struct('turn', step, 'airport_id', origin_airport_id, 'arr_delay', NULL, 'dep_delay', dep_delay)))""")
    met = (legs.select(*day, sides).where("airport_id IS NOT NULL").groupBy(*day, "turn", "airport_id")
           .agg(F.count("arr_delay").alias("arrived"), F.count(F.when(late_in, 1)).alias("arrived_late"),
                F.count("dep_delay").alias("left"), F.count(F.when(late_out, 1)).alias("left_late")))
    counts = {"turns": "arrived * left", "late_in": "arrived_late * left", "late_in_out": "arrived_late * left_late",
              "late_out_only": "(arrived - arrived_late) * left_late"}
    turns = (met.groupBy("airline_id")
             .agg(*[F.sum(F.expr(pairs)).alias(name) for name, pairs in counts.items()]))
    return (done.select("airline_id").distinct().join(turns, "airline_id", "left")
            .select("airline_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def late_arrival_prediction(spark: SparkSession, data_dir: str, prior_flights: int = 200) -> DataFrame:
    """How likely each flight of the latest year is to arrive late, learned from the years before.

    The late share of the earlier years is multiplied by a factor for the airline, the
    origin and the destination: late flights over those expected so far, with
    ``prior_flights`` average flights added to both so that rare ones stay near 1. An
    airline or airport not seen before has the factor 1. Without an earlier year there are no rows.
    """
    done = delay_values(read_flights(spark, data_dir)).withColumn("late", (F.col("arr_delay") >= LATE_MINUTES).cast("int"))
    latest = done.agg(F.max("year")).first()[0]
    features = ["airline_id", *ROUTE]
    path = run_dir(spark, "late_arrivals") + "/history"
    store.write_table(done.where(F.col("year") < F.lit(latest)).groupBy(*features)
                      .agg(F.count(F.lit(1)).alias("flights"), F.sum("late").alias("late")), path)
    history = spark.read.parquet(path)  # one row per airline and route
    flights, late = history.agg(F.sum("flights"), F.sum("late")).first()
    share = (late + 1) / (flights + 2) if flights else 0.5
    prior = F.lit(share * prior_flights)
    history = history.withColumn("expected", F.col("flights") * share)
    predicted = (done.where(F.col("year") == F.lit(latest)).groupBy(*FLIGHT_KEY)
                 .agg(F.count(F.lit(1)).alias("flights"), F.sum("late").alias("late_flights"))
                 .withColumn("chance", F.lit(share)))
    for feature in features:
        factor = history.groupBy(feature).agg(((F.sum("late") + prior) / (F.sum("expected") + prior)).alias("factor"))
        known = F.coalesce("factor", F.lit(1.0))
        history = history.join(factor, feature, "left").withColumn("expected", F.col("expected") * known).drop("factor")
        predicted = predicted.join(factor, feature, "left").withColumn("chance", F.col("chance") * known).drop("factor")
    chance = F.least(F.greatest("chance", F.lit(0.001)), F.lit(0.999))
    return predicted.where(F.lit(bool(flights))).select(*FLIGHT_KEY, "flights", "late_flights", chance.alias("late_probability"))


#: What may make a flight late on average, from the general to the particular.
DELAY_FACTORS = [["airline_id"], ["origin_airport_id"], ["dest_airport_id"], ROUTE, [*ROUTE, "airline_id"]]


def route_carrier_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each airline is likely to arrive on each route in the latest year, learned from the years before.

    The expected delay is the average of the earlier years plus an effect of the airline, each airport,
    the route and the airline on the route, each fitted to what the ones before leave unexplained. An
    effect is drawn towards zero by as much as chance alone could explain: the fewer flights a group has, and
    the less groups of its kind differ, the stronger. So an airline with few flights on a route ranks close to
    how it does elsewhere. Without an earlier year there are no rows.
    """
    done = delay_values(read_flights(spark, data_dir))
    latest = done.agg(F.max("year")).first()[0]
    earlier, delay = F.col("year") < F.lit(latest), F.col("arr_delay")
    path = run_dir(spark, "route_carrier_outlook") + "/cells"
    store.write_table(done.groupBy(*ROUTE, "airline_id").agg(
        F.count(F.when(earlier, 1)).alias("n"), F.coalesce(F.sum(F.when(earlier, delay)), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(earlier, delay * delay)), F.lit(0)).alias("squares"),
        F.count(F.when(~earlier, 1)).alias("flights"), F.avg(F.when(~earlier, delay)).alias("mean_delay")), path)
    cells = spark.read.parquet(path)  # one row per airline and route
    n, total, noise, groups = cells.where("n > 0").agg(
        F.sum("n"), F.sum("total"), F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("n")), F.count("n")).first()
    variance = noise / max(n - groups, 1) if n else 0.0
    cells = cells.withColumn("expected_delay", F.lit(total / n if n else 0.0))
    for keys in DELAY_FACTORS:
        group = Window.partitionBy(*keys)
        cells = (cells.withColumn("size", F.sum("n").over(group))
                 .withColumn("excess", F.sum(F.col("total") - F.col("n") * F.col("expected_delay")).over(group)))
        share = F.col("n") / F.col("size")  # so that each group counts once
        spread, groups = cells.where("size > 0").agg(
            F.sum(share * F.col("excess") * F.col("excess") / F.col("size")), F.sum(share)).first()
        differ = (spread - groups * variance) / n if n else 0.0
        if differ > 0:
            cells = cells.withColumn("expected_delay", F.col("expected_delay") + F.col("excess") / (
                F.col("size") + F.lit(variance / differ)))
    ranked = rank_all(cells.where((F.col("flights") > 0) & F.lit(bool(n))),
                      [F.col("expected_delay").asc(), F.col("airline_id").asc()], within=ROUTE)
    return ranked.select(*ROUTE, "airline_id", F.col("rank").cast("int").alias("rank"), "flights", "mean_delay", "expected_delay")


CUBE_TIMES = [["year", "month"], ["year"], []]
CUBE_SIDES = ["airline_id", "origin_state", "dest_state"]


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and delays by time, airline and the states of both airports, with all subtotals.

    A null column is totalled over. Airports without a state, or missing from the master, are in ``(none)``.
    The flights are reduced to one row per month, airline and airport pair before states are
    looked up and the 24 kinds of totals are formed.
    """
    versions = airport_versions(read_table(spark, data_dir, "airports")).select("airport_seq_id", "state_code")
    arrived = completed() & F.col("arr_delay").isNotNull()
    measures = {
        "scheduled": F.count(F.lit(1)), "cancelled": F.count(F.when(F.col("cancelled"), 1)),
        "diverted": F.count(F.when(F.col("diverted") & ~F.col("cancelled"), 1)), "arrivals": F.count(F.when(arrived, 1)),
        "delay_sum": F.coalesce(F.sum(F.when(arrived, F.col("arr_delay"))), F.lit(0)),
        "late": F.count(F.when(arrived & (F.col("arr_delay") >= LATE_MINUTES), 1))}
    base = read_flights(spark, data_dir).groupBy(
        "year", "month", "airline_id", "origin_airport_seq_id", "dest_airport_seq_id").agg(
        *[m.alias(name) for name, m in measures.items()])
    for side in ("origin", "dest"):
        base = base.join(versions.toDF(f"{side}_airport_seq_id", f"{side}_state"), f"{side}_airport_seq_id", "left").withColumn(
            f"{side}_state", F.coalesce(f"{side}_state", F.lit("(none)")))
    keys = ["year", "month", *CUBE_SIDES]
    base = base.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    kinds = [[*time, *sides] for time in CUBE_TIMES
             for size in range(len(CUBE_SIDES) + 1) for sides in combinations(CUBE_SIDES, size)]
    return base.groupingSets(kinds, *keys).agg(*[F.sum(m).alias(m) for m in measures]).where("scheduled > 0").select(*keys, *measures)
