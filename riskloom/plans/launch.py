"""Launch jobs: the SQL exploration tasks over the tabular launch log, the
modelling launch table built from raw launch records and their lookups, the
dashboard and map data, and distances from pads to nearby features.
"""

from __future__ import annotations

from math import asin

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import haversine_km, outcome_text, utc_timestamp
from riskloom.operators.neighbours import nearest_mixed
from riskloom.operators.ranking import renumber, running_totals
from riskloom.operators.relational import enrich, pattern_counts, rows_at_max, unique_by
from riskloom.session import work_dir
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table

LOG_COLUMNS = ["log_id", "launch_date", "launch_time_utc", "booster_version", "launch_site", "payload",
               "payload_mass_kg", "orbit", "customer", "mission_outcome", "landing_outcome"]
# Outcomes (landing success, landing type) that mean the first stage did not land.
BAD_OUTCOMES = ["False Ocean", "False RTLS", "False ASDS", "None ASDS", "None None"]
LAUNCH_CUTOFF = "2020-11-13"
RETIRED_ROCKET = "Osprey 1"
DASHBOARD_SITE = "CCA SLC 17"
WILSON_Z = 1.96


def launch_log(spark: SparkSession, folder: str) -> DataFrame:
    """The launch log with rows loaded twice counted once."""
    return unique_by(read_table(spark, folder, "launch_log"), "log_id")


def _ieq(col: str, text: str):
    """Equality ignoring ASCII case, no wildcards."""
    return F.lower(F.col(col)) == text.lower()


# ---------------------------------------------------------------- SQL tasks

def launch_sites_distinct(spark, folder):
    """Distinct launch sites exactly as stored."""
    return read_table(spark, folder, "launch_log").select("launch_site").distinct()


LAUNCH_SITES_DISTINCT_SQL = "SELECT DISTINCT launch_site FROM launch_log"


def cca_site_sample(spark, folder):
    """First five records (by log id) from sites beginning with CCA, any case."""
    return launch_log(spark, folder).filter(F.col("launch_site").ilike("CCA%")) \
        .orderBy("log_id").limit(5).select(*LOG_COLUMNS)


CCA_SITE_SAMPLE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM launch_log) WHERE launch_site ILIKE 'CCA%' ORDER BY log_id LIMIT 5
"""


def resupply_payload_total(spark, folder):
    """Total payload mass for the agency's cargo resupply customer (pattern 'ASTRA (CR%')."""
    return launch_log(spark, folder).filter(F.col("customer").ilike("ASTRA (CR%")) \
        .agg(F.sum("payload_mass_kg").cast("long").alias("total_payload_mass"))


RESUPPLY_PAYLOAD_TOTAL_SQL = """
SELECT SUM(payload_mass_kg)::BIGINT AS total_payload_mass
FROM (SELECT DISTINCT * FROM launch_log) WHERE customer ILIKE 'ASTRA (CR%'
"""


def booster_mean_payload(spark, folder):
    """Average payload mass of booster version K9 v1.1 launches."""
    return launch_log(spark, folder).filter(F.col("booster_version").ilike("K9 v1.1%")) \
        .agg(F.avg(F.col("payload_mass_kg").cast("double")).alias("avg_payload_mass"))


BOOSTER_MEAN_PAYLOAD_SQL = """
SELECT AVG(payload_mass_kg)::DOUBLE AS avg_payload_mass
FROM (SELECT DISTINCT * FROM launch_log) WHERE booster_version ILIKE 'K9 v1.1%'
"""


def first_landing_success_date(spark, folder):
    """Earliest date whose landing outcome is plain 'Success' (any case)."""
    return read_table(spark, folder, "launch_log").filter(_ieq("landing_outcome", "Success")) \
        .agg(F.min("launch_date").alias("first_date"))


FIRST_LANDING_SUCCESS_DATE_SQL = """
SELECT MIN(launch_date) AS first_date FROM launch_log WHERE lower(landing_outcome) = 'success'
"""


def mid_mass_landing_boosters(spark, folder):
    """Booster versions with a plain successful landing and 4,000 to 6,000 kg of payload."""
    return launch_log(spark, folder).filter(
        F.col("payload_mass_kg").between(4000, 6000) & _ieq("landing_outcome", "Success")) \
        .select("log_id", "booster_version")


MID_MASS_LANDING_BOOSTERS_SQL = """
SELECT log_id, booster_version FROM (SELECT DISTINCT * FROM launch_log)
WHERE payload_mass_kg BETWEEN 4000 AND 6000 AND lower(landing_outcome) = 'success'
"""


def mission_outcome_counts(spark, folder):
    """Plain-success and F-prefixed mission outcomes, side by side."""
    return pattern_counts(launch_log(spark, folder), {
        "Success": _ieq("mission_outcome", "Success"),
        "Failed": F.col("mission_outcome").ilike("F%")})


MISSION_OUTCOME_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE lower(mission_outcome) = 'success')::BIGINT AS Success,
       COUNT(*) FILTER (WHERE mission_outcome ILIKE 'F%')::BIGINT AS Failed
FROM (SELECT DISTINCT * FROM launch_log)
"""


def max_payload_boosters(spark, folder):
    """Booster versions of every launch carrying the maximum payload mass."""
    return rows_at_max(launch_log(spark, folder), "payload_mass_kg").select("log_id", "booster_version")


MAX_PAYLOAD_BOOSTERS_SQL = """
SELECT log_id, booster_version FROM (SELECT DISTINCT * FROM launch_log)
WHERE payload_mass_kg = (SELECT MAX(payload_mass_kg) FROM launch_log)
"""


def drone_failures_by_month(spark, folder):
    """Month, booster and site of each failed drone-ship landing in 2015."""
    return launch_log(spark, folder).filter(
        (F.col("landing_outcome") == "Failure (drone ship)") & F.col("launch_date").startswith("2015")) \
        .select("log_id", F.substring("launch_date", 6, 2).alias("Month"), "landing_outcome",
                "booster_version", "launch_site")


DRONE_FAILURES_BY_MONTH_SQL = """
SELECT log_id, substr(launch_date, 6, 2) AS Month, landing_outcome, booster_version, launch_site
FROM (SELECT DISTINCT * FROM launch_log)
WHERE landing_outcome = 'Failure (drone ship)' AND starts_with(launch_date, '2015')
"""


def landing_outcome_ranking(spark, folder, start: str = "2010-06-04", end: str = "2017-03-20"):
    """Landing outcomes in a date range ranked by frequency; ties share a rank.

    The rank window runs over the per-outcome counts (one row per distinct
    outcome), not over launches.
    """
    g = launch_log(spark, folder).filter(
        F.col("launch_date").between(start, end) & F.col("landing_outcome").isNotNull()) \
        .groupBy("landing_outcome").agg(F.count(F.lit(1)).alias("launches"))
    return g.withColumn("outcome_rank", F.rank().over(Window.orderBy(F.desc("launches"))).cast("int"))


LANDING_OUTCOME_RANKING_SQL = """
SELECT landing_outcome, COUNT(*)::BIGINT AS launches, (RANK() OVER (ORDER BY COUNT(*) DESC))::INT AS outcome_rank
FROM (SELECT DISTINCT * FROM launch_log)
WHERE launch_date BETWEEN '2010-06-04' AND '2017-03-20' AND landing_outcome IS NOT NULL
GROUP BY landing_outcome
"""


def payload_mass_range(spark, folder):
    """Smallest and largest payload mass: the dashboard slider bounds."""
    return read_table(spark, folder, "launch_log").agg(
        F.min("payload_mass_kg").alias("min_payload"), F.max("payload_mass_kg").alias("max_payload"))


PAYLOAD_MASS_RANGE_SQL = "SELECT MIN(payload_mass_kg) AS min_payload, MAX(payload_mass_kg) AS max_payload FROM launch_log"


def landing_class():
    """1 when the trimmed landing outcome begins with 'success' in any case, else 0."""
    return F.coalesce(F.lower(F.trim(F.col("landing_outcome"))).startswith("success"), F.lit(False)).cast("int")


def site_success_counts(spark, folder):
    """Dashboard, all sites: launches and successful landings per site."""
    return launch_log(spark, folder).groupBy("launch_site").agg(
        F.count(F.lit(1)).alias("launches"), F.sum(landing_class()).cast("long").alias("successes"))


SITE_SUCCESS_COUNTS_SQL = """
SELECT launch_site, COUNT(*)::BIGINT AS launches,
       COUNT(*) FILTER (WHERE starts_with(lower(trim(landing_outcome)), 'success'))::BIGINT AS successes
FROM (SELECT DISTINCT * FROM launch_log) GROUP BY launch_site
"""


def outcome_breakdown(df: DataFrame, site: str = "ALL") -> DataFrame:
    """For 'ALL', successes per site; for one site, launches per landing class."""
    if site == "ALL":
        return df.groupBy("launch_site").agg(F.sum(landing_class()).cast("long").alias("successes"))
    return df.filter(F.col("launch_site") == site).groupBy(landing_class().alias("class")).agg(
        F.count(F.lit(1)).alias("launches"))


def site_outcome_split(spark, folder):
    """Dashboard, one site selected: successful and failed landings at CCA SLC 17."""
    return outcome_breakdown(launch_log(spark, folder), DASHBOARD_SITE)


SITE_OUTCOME_SPLIT_SQL = """
SELECT (starts_with(lower(trim(landing_outcome)), 'success') IS TRUE)::INT AS class, COUNT(*)::BIGINT AS launches
FROM (SELECT DISTINCT * FROM launch_log) WHERE launch_site = 'CCA SLC 17' GROUP BY 1
"""


def slice_range(df: DataFrame, col: str, low, high, key: str | None = None, value: str = "ALL") -> DataFrame:
    """Rows with ``col`` in [low, high]; an equality filter on ``key`` unless value is 'ALL'."""
    out = df.filter(F.col(col).between(low, high))
    if key is not None and value != "ALL":
        out = out.filter(F.col(key) == value)
    return out


def payload_outcome_scatter(spark, folder, site: str = "ALL", low: int = 0, high: int = 10000):
    """Dashboard scatter rows: payload mass, landing class and booster category."""
    df = slice_range(launch_log(spark, folder), "payload_mass_kg", low, high, "launch_site", site)
    category = F.get(F.split(F.trim(F.col("booster_version")), " +"), 1)
    return df.select("log_id", "launch_site", "payload_mass_kg", landing_class().alias("class"),
                     category.alias("booster_category"))


PAYLOAD_OUTCOME_SCATTER_SQL = """
SELECT log_id, launch_site, payload_mass_kg,
       (starts_with(lower(trim(landing_outcome)), 'success') IS TRUE)::INT AS class,
       regexp_split_to_array(trim(booster_version), ' +')[2] AS booster_category
FROM (SELECT DISTINCT * FROM launch_log) WHERE payload_mass_kg BETWEEN 0 AND 10000
"""


def launch_log_load(spark, folder, db_table: str = "launch_log_table", clean_table: str = "launch_log_clean"):
    """Replace the SQL table of the launch log, then the clean copy with dated rows only."""
    from riskloom.sources.sql_tables import create_clean_table, replace_table

    replace_table(read_table(spark, folder, "launch_log"), db_table)
    return create_clean_table(spark, db_table, clean_table, required=["launch_date"])


LAUNCH_LOG_LOAD_SQL = "SELECT * FROM launch_log WHERE launch_date IS NOT NULL"


# ---------------------------------------------------------------- launch table

def utc_day(text: str):
    """UTC date of an ISO-8601 text, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(utc_timestamp(text)) / 86400).cast("int"))


def build_launch_table(launches: DataFrame, rockets: DataFrame, pads: DataFrame, payloads: DataFrame,
                       cores: DataFrame, cutoff: str = LAUNCH_CUTOFF,
                       exclude_rocket: str = RETIRED_ROCKET) -> DataFrame:
    """Single-core, single-payload launches up to ``cutoff`` (UTC date), enriched by id
    lookups that never drop a launch, renumbered, mass-imputed and labelled."""
    l = launches.filter((F.size("cores") == 1) & (F.size("payloads") == 1)).select(
        "launch_id", "flight_number", utc_day("date_utc").alias("Date"), "rocket", "launchpad",
        F.get("payloads", 0).alias("_payload"), F.get("cores", 0).alias("_core"))
    l = l.filter(F.col("Date") <= F.lit(cutoff).cast("date"))
    l = enrich(l, rockets, "rocket", "rocket_id", {"BoosterVersion": "name"})
    l = l.filter(~F.col("BoosterVersion").eqNullSafe(exclude_rocket))
    l = enrich(l, pads, "launchpad", "launchpad_id",
               {"LaunchSite": "name", "Longitude": "longitude", "Latitude": "latitude"})
    l = enrich(l, payloads, "_payload", "payload_id", {"PayloadMass": "mass_kg", "Orbit": "orbit"})
    l = l.withColumn("_core_id", F.col("_core.core"))
    l = enrich(l, cores, "_core_id", "core_id", {"Block": "block", "ReusedCount": "reuse_count", "Serial": "serial"})
    l = l.select("*", F.col("_core.flight").alias("Flights"), F.col("_core.gridfins").alias("GridFins"),
                 F.col("_core.reused").alias("Reused"), F.col("_core.legs").alias("Legs"),
                 F.col("_core.landpad").alias("LandingPad"),
                 outcome_text(F.col("_core.landing_success"), F.col("_core.landing_type")).alias("Outcome"))
    numbered = running_totals(l.withColumn("_g", F.lit(0)), ["_g"],
                              [F.col("flight_number").asc(), F.col("launch_id").asc()], rank_col="FlightNumber")
    mean_mass = l.agg(F.avg("PayloadMass")).first()[0]
    return numbered.select(
        "launch_id", F.col("FlightNumber").cast("long"), "Date", "BoosterVersion",
        F.coalesce(F.col("PayloadMass"), F.lit(mean_mass).cast("double")).alias("PayloadMass"),
        "Orbit", "LaunchSite", "Outcome", "Flights", "GridFins", "Reused", "Legs", "LandingPad",
        "Block", "ReusedCount", "Serial", "Longitude", "Latitude",
        F.when(F.col("Outcome").isin(BAD_OUTCOMES), 0).otherwise(1).alias("Class"))


def launch_table(spark, folder) -> DataFrame:
    return build_launch_table(*[read_table(spark, folder, t) for t in
                                ("launches", "rockets", "launchpads", "payloads", "cores")])


def launch_table_build(spark, folder):
    """Build and write the modelling launch table."""
    return write_table(launch_table(spark, folder), "launch_table")


def _outcome_sql(success: str, kind: str) -> str:
    return (f"(CASE WHEN {success} IS NULL THEN 'None' WHEN {success} THEN 'True' ELSE 'False' END"
            f" || ' ' || COALESCE({kind}, 'None'))")


LAUNCH_TABLE_BUILD_SQL = f"""
WITH l AS (
  SELECT launch_id, flight_number,
         CAST(timezone('UTC', CAST(date_utc AS TIMESTAMPTZ)) AS DATE) AS Date,
         rocket, launchpad, payloads[1] AS pid, cores[1] AS c
  FROM launches WHERE len(cores) = 1 AND len(payloads) = 1),
k AS (
  SELECT l.*, r.name AS BoosterVersion FROM l LEFT JOIN rockets r ON r.rocket_id = l.rocket
  WHERE l.Date <= DATE '2020-11-13' AND r.name IS DISTINCT FROM 'Osprey 1'),
e AS (
  SELECT k.launch_id, row_number() OVER (ORDER BY k.flight_number, k.launch_id)::BIGINT AS FlightNumber, k.Date,
         k.BoosterVersion, p.mass_kg AS PayloadMass, p.orbit AS Orbit, lp.name AS LaunchSite,
         {_outcome_sql("k.c.landing_success", "k.c.landing_type")} AS Outcome,
         k.c.flight AS Flights, k.c.gridfins AS GridFins, k.c.reused AS Reused, k.c.legs AS Legs,
         k.c.landpad AS LandingPad, co.block AS Block, co.reuse_count AS ReusedCount, co.serial AS Serial,
         lp.longitude AS Longitude, lp.latitude AS Latitude
  FROM k LEFT JOIN launchpads lp ON lp.launchpad_id = k.launchpad
         LEFT JOIN payloads p ON p.payload_id = k.pid
         LEFT JOIN cores co ON co.core_id = k.c.core)
SELECT launch_id, FlightNumber, Date, BoosterVersion,
       COALESCE(PayloadMass, (SELECT AVG(PayloadMass) FROM e)) AS PayloadMass, Orbit, LaunchSite, Outcome,
       Flights, GridFins, Reused, Legs, LandingPad, Block, ReusedCount, Serial, Longitude, Latitude,
       CASE WHEN Outcome IN ('False Ocean', 'False RTLS', 'False ASDS', 'None ASDS', 'None None') THEN 0 ELSE 1 END AS Class
FROM e
"""


def orbit_success_rate(spark, folder):
    """Landing success rate per target orbit."""
    return launch_table(spark, folder).groupBy("Orbit").agg(
        F.count(F.lit(1)).alias("launches"), F.sum("Class").cast("long").alias("successes")) \
        .withColumn("success_rate", F.col("successes") / F.col("launches"))


ORBIT_SUCCESS_RATE_SQL = f"""
WITH t AS ({LAUNCH_TABLE_BUILD_SQL})
SELECT Orbit, COUNT(*)::BIGINT AS launches, SUM(Class)::BIGINT AS successes, SUM(Class)::DOUBLE / COUNT(*) AS success_rate
FROM t GROUP BY Orbit
"""


def yearly_success_rate(spark, folder, z: float = WILSON_Z):
    """Landing success rate per year with a 95% Wilson score interval."""
    g = launch_table(spark, folder).groupBy(F.year("Date").alias("year")).agg(
        F.count(F.lit(1)).alias("launches"), F.sum("Class").cast("long").alias("successes"))
    p, n = F.col("successes") / F.col("launches"), F.col("launches")
    centre = p + F.lit(z * z) / (2 * n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z * z) / (4 * n * n))
    den = 1 + F.lit(z * z) / n
    return g.select("year", "launches", "successes", p.alias("success_rate"),
                    F.greatest(F.lit(0.0), (centre - half) / den).alias("wilson_low"),
                    F.least(F.lit(1.0), (centre + half) / den).alias("wilson_high"))


YEARLY_SUCCESS_RATE_SQL = f"""
WITH t AS ({LAUNCH_TABLE_BUILD_SQL}),
g AS (SELECT year(Date)::INT AS year, COUNT(*)::BIGINT AS launches, SUM(Class)::BIGINT AS successes FROM t GROUP BY 1)
SELECT year, launches, successes, successes::DOUBLE / launches AS success_rate,
       GREATEST(0, (successes::DOUBLE / launches + 1.96 * 1.96 / (2 * launches)
         - 1.96 * SQRT((successes::DOUBLE / launches) * (1 - successes::DOUBLE / launches) / launches
                       + 1.96 * 1.96 / (4 * launches * launches))) / (1 + 1.96 * 1.96 / launches)) AS wilson_low,
       LEAST(1, (successes::DOUBLE / launches + 1.96 * 1.96 / (2 * launches)
         + 1.96 * SQRT((successes::DOUBLE / launches) * (1 - successes::DOUBLE / launches) / launches
                       + 1.96 * 1.96 / (4 * launches * launches))) / (1 + 1.96 * 1.96 / launches)) AS wilson_high
FROM g
"""


def launch_outcome_labels(spark, folder):
    """Frequency of each landing outcome text and the label it maps to."""
    return launch_table(spark, folder).groupBy("Outcome").agg(F.count(F.lit(1)).alias("launches")) \
        .withColumn("Class", F.when(F.col("Outcome").isin(BAD_OUTCOMES), 0).otherwise(1)) \
        .orderBy(F.desc("launches"))


LAUNCH_OUTCOME_LABELS_SQL = f"""
WITH t AS ({LAUNCH_TABLE_BUILD_SQL})
SELECT Outcome, COUNT(*)::BIGINT AS launches, MIN(Class)::INT AS Class FROM t GROUP BY Outcome ORDER BY launches DESC
"""


def first_per_group(df: DataFrame, by: str, cols: list[str], order_by: str) -> DataFrame:
    """First non-null value of each column in each group, in ``order_by`` order."""
    return df.groupBy(by).agg(*[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c)
                                for c in cols])


def launch_site_outcomes(spark, folder):
    """Map data per site: coordinates, successful and failed landings, marker colour."""
    t = launch_table(spark, folder)
    pos = first_per_group(t, "LaunchSite", ["Latitude", "Longitude"], "FlightNumber")
    counts = t.groupBy("LaunchSite").agg(F.count_if(F.col("Class") == 1).cast("long").alias("successes"),
                                         F.count_if(F.col("Class") == 0).cast("long").alias("failures"))
    return pos.join(counts, pos.LaunchSite.eqNullSafe(counts.LaunchSite)).select(
        pos.LaunchSite, "Latitude", "Longitude", "successes", "failures",
        F.when(F.col("successes") > F.col("failures"), "green").otherwise("red").alias("marker_color"))


LAUNCH_SITE_OUTCOMES_SQL = f"""
WITH t AS ({LAUNCH_TABLE_BUILD_SQL})
SELECT LaunchSite, arg_min(Latitude, FlightNumber) FILTER (WHERE Latitude IS NOT NULL) AS Latitude,
       arg_min(Longitude, FlightNumber) FILTER (WHERE Longitude IS NOT NULL) AS Longitude,
       COUNT(*) FILTER (WHERE Class = 1)::BIGINT AS successes, COUNT(*) FILTER (WHERE Class = 0)::BIGINT AS failures,
       CASE WHEN COUNT(*) FILTER (WHERE Class = 1) > COUNT(*) FILTER (WHERE Class = 0) THEN 'green' ELSE 'red' END AS marker_color
FROM t GROUP BY LaunchSite
"""


# ---------------------------------------------------------------- geography

EARTH_KM = 6373.0
#: Sides of the search cubes, on a sphere of radius 1; a cube of side 2 holds half the globe.
CUBE_SIDES = (1 / 32, 1 / 8, 1 / 2, 2)


def _cube(lat: str, lon: str, side: float) -> dict:
    """The cube of a point on the unit sphere, as three whole coordinates."""
    la, lo = F.radians(lat), F.radians(lon)
    axes = {"cx": F.cos(la) * F.cos(lo), "cy": F.cos(la) * F.sin(lo), "cz": F.sin(la)}
    return {name: F.floor(value / side) for name, value in axes.items()}


def nearest_features(sites: DataFrame, features: DataFrame, site_name: str = "name") -> DataFrame:
    """Nearest feature of each kind to each site by great-circle distance (radius 6373 km),
    the smaller feature_id on a tie.

    Points are placed in cubes. Whatever lies within one side of a site is in its cube or the
    26 around it, so a feature found within that distance is the nearest. Sites that find
    none so near look again in larger cubes; the largest hold everything.
    """
    work_dir(sites.sparkSession, "nearest")
    kinds = [r["kind"] for r in features.select("kind").distinct().collect()]  # a short vocabulary
    pending = sites.select(F.col(site_name).alias("site"), F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
                           F.explode(F.array(*[F.lit(k) for k in kinds]).cast("array<string>")).alias("kind"))
    found = None
    for side in CUBE_SIDES:
        around = pending.withColumns(_cube("s_lat", "s_lon", side))
        for axis in ("cx", "cy", "cz"):
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        near = features.withColumns(_cube("latitude", "longitude", side)).join(around, ["kind", "cx", "cy", "cz"])
        best = near.withColumn("distance_km", haversine_km(F.col("s_lat"), F.col("s_lon"), F.col("latitude"), F.col("longitude"))) \
            .groupBy("site", "kind").agg(F.min_by(F.struct("feature_id", F.col("name").alias("feature_name"), "distance_km"),
                                                  F.struct("distance_km", "feature_id")).alias("b")) \
            .select("site", "kind", "b.feature_id", "b.feature_name", "b.distance_km")
        if side < 2:
            # The arc whose chord is one side long, less room for rounding.
            best = best.filter(F.col("distance_km") <= 2 * EARTH_KM * asin(side / 2) * (1 - 1e-9))
        best = best.checkpoint()
        found = best if found is None else found.unionByName(best)
        pending = pending.join(best, ["site", "kind"], "left_anti")
        if pending.isEmpty():
            break
    return found


def site_nearest_features(spark, folder):
    """Distance from each launch pad to its nearest coastline, city, railway and highway."""
    return nearest_features(read_table(spark, folder, "launchpads"), read_table(spark, folder, "geo_features"))


SITE_NEAREST_FEATURES_SQL = """
WITH d AS (
  SELECT p.name AS site, g.kind, g.feature_id, g.name AS feature_name,
         2 * 6373.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (SELECT p.*, g.*, LEAST(1, GREATEST(0,
           pow(sin(radians(g.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - p.longitude) / 2), 2))) AS a
        FROM launchpads p, geo_features g) x
  JOIN launchpads p ON p.launchpad_id = x.launchpad_id JOIN geo_features g ON g.feature_id = x.feature_id)
SELECT site, kind, feature_id, feature_name, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY site, kind ORDER BY distance_km, feature_id) = 1
"""


# ---------------------------------------------------------------- saved pages

def page_titles(spark, folder):
    """Title of every saved page, repeated fetches included."""
    from riskloom.sources.html_tables import page_titles as titles

    return titles(read_table(spark, folder, "launch_pages"))


def launch_table_cells(spark, folder):
    """Every cell of the launch tables of every saved page."""
    from riskloom.sources.html_tables import table_cells

    return table_cells(read_table(spark, folder, "launch_pages"))


def launch_page_headers(spark, folder):
    """Column names of each launch table, from the latest fetch of each url."""
    from riskloom.sources.html_tables import latest_fetch, table_headers

    latest = latest_fetch(read_table(spark, folder, "launch_pages"))
    return table_headers(latest)


def launch_page_records(spark, folder):
    """Launch records scraped from the latest fetch of each saved page."""
    from riskloom.sources.html_tables import latest_fetch, table_cells, table_records

    latest = latest_fetch(read_table(spark, folder, "launch_pages"))
    return table_records(table_cells(latest))


def unify_launches(launches: DataFrame, payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """Launch records and flights scraped from saved pages in one table, each filling what the other lacks.

    One row per launch, and one per scraped flight that no launch has.  Of several rows of a flight the one
    fetched last counts (ties: larger page_id, then first in the page).  A launch has mass and orbit of its own only
    with exactly one payload.
    """
    from riskloom.sources.html_tables import flight_facts, table_cells

    known = unique_by(launches.select("launch_id", "flight_number", "date_utc", "payloads"), "launch_id")
    known = known.select("launch_id", "flight_number", utc_day("date_utc").alias("_date"),
                         F.when(F.size("payloads") == 1, F.get("payloads", 0)).alias("_payload"))
    known = enrich(known, payloads, "_payload", "payload_id", {"_mass": "mass_kg", "_orbit": "orbit"})
    facts = flight_facts(table_cells(pages)).join(unique_by(pages.select("page_id", "fetched_at"), "page_id"), "page_id")
    newest = F.struct("fetched_at", "page_id", -F.col("table_index"), -F.col("row_index"))
    shown = facts.groupBy("flight_number").agg(
        F.max_by(F.struct("page_id", "launch_date", "payload_mass_kg", "orbit"), newest).alias("p"))
    return known.join(shown, "flight_number", "full").select(
        F.col("flight_number").cast("long"), "launch_id", "p.page_id", F.coalesce("_date", "p.launch_date").alias("launch_date"),
        F.coalesce("_mass", "p.payload_mass_kg").alias("payload_mass_kg"), F.coalesce("_orbit", "p.orbit").alias("orbit"))


def launch_unified_table(spark, folder):
    """Write the launches known from records and from saved pages as one table."""
    tables = [read_table(spark, folder, t) for t in ("launches", "payloads", "launch_pages")]
    return write_table(unify_launches(*tables), "launch_unified")


# ---------------------------------------------------------------- model features

NUMERIC_FEATURES = ["FlightNumber", "PayloadMass", "Flights", "GridFins", "Reused", "Legs", "Block", "ReusedCount"]
CATEGORY_FEATURES = ["Orbit", "LaunchSite", "LandingPad", "Serial"]


def feature_matrix(t: DataFrame, id_col: str = "launch_id") -> DataFrame:
    """Sparse standardised features: (id, feature, value, scaled).

    Numeric and boolean columns become doubles (one row per id and feature,
    nulls kept); each non-null category value becomes an indicator named
    column_value (spaces to underscores), with a row only where it is 1.
    Every feature is centred and divided by its population standard deviation
    over all rows (0 when that is 0); nulls stay null. Indicator statistics
    follow from their counts, so no dense matrix is ever built.
    """
    nums = t.select(id_col, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])))
    cats = t.select(id_col, F.inline(F.array(*[
        F.struct(F.concat(F.lit(c + "_"), F.regexp_replace(F.col(c), " ", "_")).alias("feature"),
                 F.when(F.col(c).isNotNull(), F.lit(1.0)).alias("value")) for c in CATEGORY_FEATURES]))) \
        .filter(F.col("feature").isNotNull())
    n = t.agg(F.count(F.lit(1)).alias("_n"))
    num_stats = nums.groupBy("feature").agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"))
    n_rows = n.first()["_n"]
    cat_stats = cats.groupBy("feature").agg(F.count(F.lit(1)).alias("_k")).withColumn("_n", F.lit(n_rows)) \
        .select("feature", (F.col("_k") / F.col("_n")).alias("_mean"),
                F.sqrt((F.col("_k") / F.col("_n")) * (1 - F.col("_k") / F.col("_n"))).alias("_std"))
    stats = num_stats.unionByName(cat_stats)
    rows = nums.unionByName(cats).join(stats, "feature")
    scaled = F.when(F.col("value").isNull(), None).when(
        F.coalesce(F.col("_std"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("_mean")) / F.col("_std"))
    return rows.select(id_col, "feature", "value", scaled.alias("scaled"))


def launch_feature_matrix(spark, folder):
    """Standardised model features of the launch table, in sparse long form."""
    return feature_matrix(launch_table(spark, folder))


_FEATURE_CTES = f"""t AS ({LAUNCH_TABLE_BUILD_SQL}),
nums AS (
  {" UNION ALL ".join(f"SELECT launch_id, '{c}' AS feature, {c}::DOUBLE AS value FROM t" for c in NUMERIC_FEATURES)}),
cats AS (
  {" UNION ALL ".join(f"SELECT launch_id, '{c}_' || replace({c}, ' ', '_') AS feature, 1.0::DOUBLE AS value FROM t WHERE {c} IS NOT NULL" for c in CATEGORY_FEATURES)}),
ns AS (SELECT feature, AVG(value) AS m, STDDEV_POP(value) AS s FROM nums GROUP BY feature),
cs AS (SELECT feature, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM t) AS m,
              SQRT((COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM t)) * (1 - COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM t))) AS s
       FROM cats GROUP BY feature)"""

LAUNCH_FEATURE_MATRIX_SQL = f"""
WITH {_FEATURE_CTES},
r AS (SELECT nums.*, m, s FROM nums JOIN ns USING (feature) UNION ALL SELECT cats.*, m, s FROM cats JOIN cs USING (feature))
SELECT launch_id, feature, value,
       CASE WHEN value IS NULL THEN NULL WHEN COALESCE(s, 0) = 0 THEN 0.0 ELSE (value - m) / s END AS scaled
FROM r
"""


# ---------------------------------------------------------------- nearest neighbours

def knn_points(t: DataFrame, id_col: str = "launch_id", label: str = "Class") -> DataFrame:
    """Per launch: its standardised numbers and, for each category, the place of its value and that value's weight.

    A standardised indicator differs by 1 / its standard deviation between launches that have it and others.  So
    launches with different values of a category are apart, squared, by the sum of both values' weights 1 / variance,
    and no dense vector is built.  A missing category has place -1 and weight 0.
    """
    fm, n = feature_matrix(t, id_col), t.count()
    share = F.col("_k") / F.lit(n)
    values = fm.filter(~F.col("feature").isin(NUMERIC_FEATURES)).groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    values = renumber(values, [F.col("_k").desc(), F.col("feature").asc()], "_place").select(
        "feature", "_place", F.when(share < 1, 1.0 / (share * (1 - share))).otherwise(0.0).alias("_weight"))

    def of(category, col):
        return F.max(F.when(F.startswith("feature", F.lit(category + "_")), F.col(col)))

    facts = fm.join(values, "feature", "left").groupBy(id_col).agg(
        *[F.coalesce(F.max(F.when(F.col("feature") == f, F.col("scaled"))), F.lit(0.0)).alias(f) for f in NUMERIC_FEATURES],
        *[F.coalesce(of(c, "_place"), F.lit(-1)).alias(c) for c in CATEGORY_FEATURES],
        *[F.coalesce(of(c, "_weight"), F.lit(0.0)).alias(f"{c}_weight") for c in CATEGORY_FEATURES])
    return t.select(id_col, label).join(facts, id_col)


def knn_leave_one_out(pts: DataFrame, k: int = 5, id_col: str = "launch_id", label: str = "Class") -> DataFrame:
    """Exact leave-one-out k-nearest-neighbour vote (distance ties to the smaller id),
    using the search by blocks; with fewer than k + 1 points every other
    point votes and the majority must exceed half of them."""
    # The value that fewest launches share sets them furthest apart, so it sorts them first.
    nn = nearest_mixed(pts, k, id_col, label, NUMERIC_FEATURES[::-1], CATEGORY_FEATURES[::-1])
    votes = nn.select(id_col, F.aggregate("nn", F.lit(0), lambda acc, x: acc + x[label]).alias("votes_1"),
                      F.size("nn").alias("_m"))
    out = pts.select(id_col, label).join(votes, id_col, "left")
    m = F.coalesce(F.col("_m"), F.lit(0))
    predicted = F.when(m >= k, (F.col("votes_1") >= (k // 2 + 1)).cast("int")).otherwise(
        (F.col("votes_1") > m / 2).cast("int"))
    res = out.select(id_col, F.coalesce("votes_1", F.lit(0)).cast("int").alias("votes_1"),
                     F.coalesce(predicted, F.lit(0)).cast("int").alias("predicted"), label)
    return res.select(id_col, "votes_1", "predicted", (F.col("predicted") == F.col(label)).alias("correct"))


def launch_knn_classify(spark, folder):
    """Leave-one-out five-nearest-neighbour landing prediction for every launch."""
    return knn_leave_one_out(knn_points(launch_table(spark, folder)))


LAUNCH_KNN_CLASSIFY_SQL = f"""
WITH {_FEATURE_CTES},
feats AS (SELECT feature, m, s FROM ns UNION ALL SELECT feature, m, s FROM cs),
present AS (SELECT launch_id, feature, value FROM nums UNION ALL SELECT launch_id, feature, value FROM cats),
dense AS (
  SELECT t.launch_id, f.feature,
         CASE WHEN COALESCE(f.s, 0) = 0 THEN 0.0
              WHEN f.feature IN (SELECT feature FROM ns) THEN COALESCE((p.value - f.m) / f.s, 0.0)
              ELSE (COALESCE(p.value, 0.0) - f.m) / f.s END AS x
  FROM t CROSS JOIN feats f LEFT JOIN present p ON p.launch_id = t.launch_id AND p.feature = f.feature),
d AS (SELECT a.launch_id AS i, b.launch_id AS j, sqrt(SUM((a.x - b.x) * (a.x - b.x))) AS dist
      FROM dense a JOIN dense b ON a.feature = b.feature AND a.launch_id <> b.launch_id GROUP BY 1, 2),
nn AS (SELECT i, j FROM d QUALIFY row_number() OVER (PARTITION BY i ORDER BY dist, j) <= 5),
v AS (SELECT nn.i, SUM(t.Class)::INT AS votes_1, COUNT(*) AS m FROM nn JOIN t ON t.launch_id = nn.j GROUP BY nn.i)
SELECT t.launch_id, COALESCE(v.votes_1, 0)::INT AS votes_1,
       (CASE WHEN v.m >= 5 THEN v.votes_1 >= 3 ELSE COALESCE(v.votes_1, 0) > COALESCE(v.m, 0) / 2 END)::INT AS predicted,
       (CASE WHEN v.m >= 5 THEN v.votes_1 >= 3 ELSE COALESCE(v.votes_1, 0) > COALESCE(v.m, 0) / 2 END)::INT = t.Class AS correct
FROM t LEFT JOIN v ON v.i = t.launch_id
"""


# ---------------------------------------------------------------- boosters

def launch_core_history(spark, folder):
    """Record of each launch's cores as known at liftoff: earlier flights, landing attempts, landings and idle days.

    Only launches that have flown at a strictly earlier instant count, so the values leak nothing into models. A
    core's launches are the longest group that is ordered.
    """
    flown = read_table(spark, folder, "launches").select(
        "launch_id", "upcoming", F.unix_micros(utc_timestamp("date_utc")).alias("at"), F.explode("cores").alias("c"))
    counted = lambda flag: F.when(~F.col("upcoming"), F.count_if(F.col(flag))).otherwise(0)
    entries = flown.where("at IS NOT NULL AND c.core != ''").groupBy("launch_id", "at", "upcoming", F.col("c.core").alias("core")).agg(
        counted("c.landing_attempt").alias("attempts"), counted("c.landing_success").alias("landings"))
    past = Window.partitionBy("core").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    total = lambda value: F.coalesce(F.sum(value).over(past), F.lit(0)).cast("long")
    latest = F.max(F.when(~F.col("upcoming"), F.col("at"))).over(past)
    return entries.select("launch_id", "core", total((~F.col("upcoming")).cast("int")).alias("flights"), total("attempts").alias("landing_attempts"),
                          total("landings").alias("landings"), ((F.col("at") - latest) / 86_400_000_000).alias("idle_days"))


LAUNCH_CORE_HISTORY_SQL = """
WITH e AS (
  SELECT launch_id, upcoming, epoch_us(TRY_CAST(date_utc AS TIMESTAMPTZ)) AS us, unnest(cores) AS c FROM launches),
named AS (SELECT * FROM e WHERE us IS NOT NULL AND c.core <> ''),
wanted AS (SELECT DISTINCT launch_id, us, c.core AS core FROM named)
SELECT r.launch_id, r.core, COUNT(DISTINCT p.launch_id) AS flights,
       COUNT(*) FILTER (WHERE p.c.landing_attempt) AS landing_attempts, COUNT(*) FILTER (WHERE p.c.landing_success) AS landings,
       (r.us - MAX(p.us)) / 86400000000.0 AS idle_days
FROM wanted r LEFT JOIN named p ON p.c.core = r.core AND NOT p.upcoming AND p.us < r.us
GROUP BY r.launch_id, r.core, r.us
"""
