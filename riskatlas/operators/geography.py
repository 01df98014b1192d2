"""Events by place: totals per level, hot spots on the map, nearest events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.columns import risk_index, sum_or_zero
from riskatlas.operators.analysis import events_with_country
from riskatlas.operators.curate import non_root

PLACES = {"country": "action_geo_country_code", "region": "action_geo_adm1_code", "place": "action_geo_fullname"}

EARTH_KM = 6371.0
BAND_DEGREES = 0.5
DAYS_PER_BIN = 7
# Root codes of the events behind each kind of report; other kinds take every event.
ROOTS_OF_COUNT_TYPE = {
    "PROTEST": ("14",), "ARREST": ("17",), "KIDNAP": ("18",), "KILL": ("18", "19", "20"), "WOUND": ("18", "19", "20")}


def risk_by_place_level(clean: DataFrame) -> DataFrame:
    """Events and risk index of non-root events for the world, each country, region
    and place.  Rows are first summed per place, then the few sums per level.

    Columns finer than ``level`` are null, as are missing regions and places."""
    places = events_with_country(clean).where(non_root()).groupBy(*(F.col(c).alias(n) for n, c in PLACES.items())).agg(
        F.count("*").alias("n_events"), sum_or_zero(risk_index("num_mentions", "avg_tone")).alias("risk_index"))
    names = list(PLACES)
    levels = [[F.col(c) for c in names[:k]] for k in range(len(names) + 1)]
    level = F.element_at(F.array(*map(F.lit, ("place", "region", "country", "world"))), F.bit_count(F.grouping_id()) + 1)
    return places.groupingSets(levels, *names).agg(
        level.alias("level"), F.sum("n_events").alias("n_events"), F.sum("risk_index").alias("risk_index")).select(
        "level", *names, "n_events", "risk_index")


def risk_hot_spots(clean: DataFrame) -> DataFrame:
    """How far the risk around each one-degree cell departs from the world's.

    ``hot_spot`` compares the summed index of the ``k`` cells with events among a
    cell and the eight around it with what k average cells would have, in standard
    deviations; strongly negative means a risky area.  Cells meet across the
    180-degree meridian, not across the poles.  All steps after the first sum work
    on 64,800 cells at most.
    """
    inside = F.col("action_geo_lat").between(-90, 90) & F.col("action_geo_long").between(-180, 180)
    wrapped = lambda lon: F.pmod(lon + 180, F.lit(360)) - 180
    cells = events_with_country(clean).where(non_root() & inside).groupBy(
        F.least(F.floor("action_geo_lat"), F.lit(89)).cast("int").alias("lat_cell"),
        wrapped(F.floor("action_geo_long")).cast("int").alias("lon_cell")).agg(
        F.count("*").alias("n_events"), sum_or_zero(risk_index("num_mentions", "avg_tone")).alias("risk_index"))
    world = cells.agg(F.struct(F.count("*").cast("double").alias("n"), F.avg("risk_index").alias("m"),
                               F.stddev_pop("risk_index").alias("s"))).scalar()
    steps = F.array(*(F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)))
    around = cells.select("lat_cell", "lon_cell", "risk_index", F.explode(steps).alias("step")).groupBy(
        (F.col("lat_cell") + F.col("step.y")).alias("lat_cell"),
        wrapped(F.col("lon_cell") + F.col("step.x")).cast("int").alias("lon_cell")).agg(
        F.count("*").cast("int").alias("k"), F.sum("risk_index").alias("near"))
    spots = cells.join(around, ["lat_cell", "lon_cell"]).withColumn("world", world)
    n, k = F.col("world.n"), F.col("k")
    spread = F.col("world.s") * F.sqrt(F.greatest(F.try_divide(n * k - k * k, n - 1), F.lit(0.0)))
    return spots.select("lat_cell", "lon_cell", "n_events", "risk_index", "k",
                        F.try_divide(F.col("near") - k * F.col("world.m"), spread).alias("hot_spot"))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    across = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half(lat_a, lat_b) + across, F.lit(1.0))))


def nearest_events(reports: DataFrame, events: DataFrame, max_km: float = 50, max_days: int = 3) -> DataFrame:
    """Add ``event_id`` and ``distance_km`` (to 0.001) of the nearest fitting event.

    ``reports`` has a unique ``report_id``, report_date, count_type, geo_lat and
    geo_long; ``events`` is the clean event table.  An event fits if it is near
    enough in place and time and its root code suits the count type.  Of equal
    distances the nearer date wins, then the smaller id.  Both are null if nothing
    fits or the report lacks a date or a place.

    Events of one place, day and root code are first merged into that with the
    smallest id, so busy cities stay small.  Reports look into the cells of a grid
    and the bins of days that their reach touches.
    """
    valid = lambda lat, lon: F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
    day = lambda c: F.datediff(c, F.lit("1970-01-01").cast("date"))
    cell = lambda degrees: F.floor(degrees / BAND_DEGREES).cast("int")
    n_cells = int(360 / BAND_DEGREES)
    points = events.where(valid("action_geo_lat", "action_geo_long") & F.col("sqldate").isNotNull()).groupBy(
        F.col("action_geo_lat").alias("lat"), F.col("action_geo_long").alias("lon"), F.col("event_root_code").alias("root"),
        day(F.col("sqldate")).alias("day")).agg(F.min("global_event_id").alias("id")).where("id is not null").withColumns({
            "band": cell(F.col("lat")), "column": F.pmod(cell(F.col("lon")), F.lit(n_cells)),
            "bin": F.floor(F.col("day") / DAYS_PER_BIN).cast("int")})

    reach = max_km / EARTH_KM
    lat, lon, slack = F.col("geo_lat"), F.col("geo_long"), 1e-6
    # Degrees of longitude that the reach spans; all of them around a pole.
    width = F.when(F.abs(F.radians(lat)) + reach < 1.57, F.degrees(F.asin(F.sin(F.lit(reach)) / F.cos(F.radians(lat)))))
    height, width = F.degrees(F.lit(reach)) + slack, F.coalesce(width + slack, F.lit(180.0))
    columns = F.array_distinct(F.transform(F.sequence(cell(lon - width), cell(lon + width)), lambda c: F.pmod(c, F.lit(n_cells))))
    bins = F.sequence(*(F.floor((F.col("at") + d) / DAYS_PER_BIN).cast("int") for d in (-max_days, max_days)))
    placed = reports.where(valid("geo_lat", "geo_long") & F.col("report_date").isNotNull()).select(
        "report_id", "count_type", "geo_lat", "geo_long", day(F.col("report_date")).alias("at"))
    looking = placed.withColumn("band", F.explode(F.sequence(cell(lat - height), cell(lat + height)))) \
        .withColumn("column", F.explode(columns)).withColumn("bin", F.explode(bins))

    suits = F.lit(True)
    for kind, roots in ROOTS_OF_COUNT_TYPE.items():
        suits = F.when(F.col("count_type") == kind, F.col("root").isin(*roots)).otherwise(suits)
    km, days = distance_km(lat, lon, F.col("lat"), F.col("lon")), F.abs(F.col("at") - F.col("day"))
    found = looking.join(points, ["band", "column", "bin"]).where((days <= max_days) & suits).withColumn("km", km) \
        .where(F.col("km") <= max_km).groupBy("report_id").agg(
        F.min(F.struct(F.round("km", 3).alias("km"), days.alias("days"), "id")).alias("best"))
    return reports.join(found, "report_id", "left").select(
        *reports.columns, F.col("best.id").alias("event_id"), F.col("best.km").alias("distance_km"))
