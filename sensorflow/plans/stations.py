"""How the cities report: gaps and delays of their readings, names the lookup lacks, and what held when.

A city has at most one row for each distinct time in the windows below, however many readings
repeat that time, so a city that sends far more than others stays small enough to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.functions import fill_missing_units, normalize_name
from sensorflow.operators.enrich import bounded_broadcast
from sensorflow.plans import ingest
from sensorflow.sources.tables import is_finished_xml, landed_population_lines, landed_reading_files, read_table, skip_inflight_files

#: Names of the lookup that one row is compared with at once.
NAMES = 1000


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, time and temperatures of every valid landed record, with the file it came from."""
    valid = ingest.route_files(skip_inflight_files(landed_reading_files(spark, tables_dir))).where("error is null")
    celsius, fahrenheit = fill_missing_units(F.col("celsius"), F.col("fahrenheit"))
    return valid.select(normalize_name(F.col("city")).alias("city"), "measured_at_ts", celsius.alias("celsius"), fahrenheit.alias("fahrenheit"),
                        "feed", "source_file", "position", "modified_at")


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and time of all stored and landed readings."""
    stored = read_table(spark, tables_dir, "stored_temperatures")
    return stored.select("city", "measured_at_ts").union(_landed(spark, tables_dir).select("city", "measured_at_ts"))


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def city_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each city reports, and whether it has now been silent for longer than ever before."""
    landed = read_table(spark, tables_dir, "reading_files").where(is_finished_xml(F.col("path")))
    newest = F.lit(landed.agg(F.unix_micros(F.max("modified_at"))).first()[0]).cast("long")
    times = _measured(spark, tables_dir).distinct()
    following = F.lead("measured_at_ts").over(Window.partitionBy("city").orderBy("measured_at_ts"))
    gaps = times.withColumn("gap", _seconds(F.col("measured_at_ts"), following)).groupBy("city", "gap").agg(
        F.count("*").alias("n"), F.min("measured_at_ts").alias("start"), F.max("measured_at_ts").alias("last"))
    number = F.when(F.col("gap").isNotNull(), F.col("n"))  # the last time has no gap
    city = Window.partitionBy("city")
    gaps = gaps.withColumn("upto", F.sum(number).over(city.orderBy("gap"))).withColumn("all", F.sum(number).over(city))
    rows = gaps.groupBy("city").agg(
        F.sum("n").alias("times"), F.max("last").alias("last_measured"), F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("gap"))).alias("median_gap"),
        F.max("gap").alias("longest_gap"), F.max_by("start", "gap").alias("gap_from"))
    silent = (newest - F.unix_micros("last_measured")) / 1e6
    return rows.withColumn("silent_for", silent).withColumn("overdue", F.col("silent_for") > F.col("longest_gap"))


def _spread(counts: DataFrame, keys: list[str]) -> DataFrame:
    """For each group the number of its readings and the median, 95 % and greatest ``delay``, from ``n`` readings of each delay."""
    group = Window.partitionBy(*keys)
    rows = counts.groupBy(*keys, "delay").agg(F.sum("n").alias("n"))
    rows = rows.withColumn("upto", F.sum("n").over(group.orderBy("delay"))).withColumn("all", F.sum("n").over(group))

    def least(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay")))

    return rows.groupBy(*keys).agg(F.sum("n").alias("readings"), least(50).alias("median_delay"), least(95).alias("p95_delay"), F.max("delay").alias("max_delay"))


def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from measurement to landing per feed and hour, and the city that took longest.

    A reading that a feed sends several times landed when it came first.
    """
    first = _landed(spark, tables_dir).groupBy("feed", "city", "measured_at_ts", "celsius", "fahrenheit").agg(F.min("modified_at").alias("landed"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("landed") / 3600) * 3600)
    counts = first.groupBy("feed", hour.alias("hour"), "city", _seconds(F.col("measured_at_ts"), F.col("landed")).alias("delay")).agg(F.count("*").alias("n"))
    slowest = _spread(counts, ["feed", "hour", "city"]).groupBy("feed", "hour").agg(
        F.min(F.struct((-F.col("median_delay")).alias("delay"), "city")).alias("slowest"))
    return _spread(counts, ["feed", "hour"]).join(slowest, ["feed", "hour"]).select(
        "feed", "hour", "readings", "median_delay", "p95_delay", "max_delay", F.col("slowest.city").alias("slowest_city"), (-F.col("slowest.delay")).alias("slowest_delay"))


def lookup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities of readings that the country lookup lacks, each with the lookup city whose name is nearest.

    The lookup's names are dealt over blocks.  Each missing city meets every block once, and the
    nearest name of all blocks is kept.  Names whose length alone differs by more than the least
    distance so far aren't compared.  The longest come first, which leaves out most for a very long city.
    """
    def plain(city: Column) -> Column:
        return F.trim(F.lower(city))

    lookup = read_table(spark, tables_dir, "city_countries")
    blocks = max(1, -(-lookup.count() // NAMES))
    names = lookup.groupBy(F.pmod(F.hash("city"), F.lit(blocks)).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct((-F.length(plain(F.col("city")))).alias("order"), plain(F.col("city")).alias("name"), "city", "country"))).alias("names"))
    missing = _measured(spark, tables_dir).groupBy("city").agg(
        F.count("*").alias("readings"), F.min("measured_at_ts").alias("first_measured"), F.max("measured_at_ts").alias("last_measured"))
    missing = missing.join(lookup.select("city"), "city", "left_anti").withColumn("name", plain(F.col("city")))
    # Few rows with much work each: spread them, which the planner wouldn't do for their size.
    rows = missing.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "city", "block")
    farther = F.greatest(F.length("name"), -F.col("names")[0]["order"]) + 1  # than any name can be
    none = F.struct(farther.alias("distance"), F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("country"))

    def nearer(best: Column, c: Column) -> Column:
        distance = F.call_function("levenshtein", F.col("name"), c["name"], best["distance"])  # -1 if it is greater than the least so far
        return F.least(best, F.struct(F.pmod(distance, F.lit(2**31 - 1)).alias("distance"), c["city"].alias("city"), c["country"].alias("country")))

    near = F.when(F.col("names").isNotNull(), F.aggregate("names", none, nearer))
    rows = rows.join(bounded_broadcast(names), "block", "left").withColumn("near", near)
    best = rows.groupBy("city", "readings", "first_measured", "last_measured").agg(F.min("near").alias("near"))
    return best.select("city", "readings", "first_measured", "last_measured", F.col("near.city").alias("suggestion"), F.col("near.distance").alias("distance"), F.col("near.country").alias("country"))


def city_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What held in each city at any time: its newest temperatures and population, one row per span without a change.

    Of several readings of one time the first to arrive counts, stored ones before landed ones; of
    several populations the last.
    """
    values = ["celsius", "fahrenheit"]

    def arrived(new: int, batch: Column, at: Column) -> Column:
        return F.struct(F.lit(new).alias("new"), batch.cast("long").alias("batch"), at.cast("timestamp").alias("at"), "source_file", "position", *values).alias("arrival")

    stored = read_table(spark, tables_dir, "stored_temperatures").select("city", "measured_at_ts", arrived(0, F.col("batch_id"), F.lit(None)))
    landed = _landed(spark, tables_dir).select("city", "measured_at_ts", arrived(1, F.lit(None), F.col("modified_at")))
    readings = stored.union(landed).groupBy("city", F.col("measured_at_ts").alias("at")).agg(F.min("arrival").alias("arrival"))
    people = ingest.population_ingest(landed_population_lines(spark, tables_dir)).rows.groupBy("city", F.col("updated_at_ts").alias("at")).agg(
        F.max(F.struct("modified_at", "source_file", "line_no", "population_M")).alias("stated"))

    by_time = Window.partitionBy("city").orderBy("at")
    known = readings.join(people, ["city", "at"], "full").select("city", "at", *[
        F.last(source, ignorenulls=True).over(by_time)[name].alias(name) for source, name in (("arrival", "celsius"), ("arrival", "fahrenheit"), ("stated", "population_M"))])
    state = F.struct(*values, "population_M")
    changed = known.withColumn("before", F.lag(state).over(by_time)).where(~F.col("before").eqNullSafe(state))
    following = F.lead("at").over(by_time)
    return changed.select("city", *values, "population_M", F.col("at").alias("active_from"), following.alias("active_to"), following.isNull().alias("active_flag"))
