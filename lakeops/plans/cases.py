"""Pandemic case-series reports: slices, ratios, running totals, QA and overlays.

``case_series`` holds one row per place, date and case type with a cumulative
``cases`` value and its daily ``difference``. Rows repeat and file order is
shuffled, so every report aggregates (repeats count each time) rather than
assuming one row per key. Per-group work is always pre-aggregated before a
window or join: a running total runs over one row per date, not per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.sources.tables import read_table

COUNTRY = "United States"
PROVINCE = "South Carolina"


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_series")


# --- operators -------------------------------------------------------------


def region_rows(cases: DataFrame, country: str, province: str, start, end) -> DataFrame:
    """Rows of one country and province in an inclusive date range."""
    return cases.where(
        (F.col("country_region") == country)
        & (F.col("province_state") == province)
        & F.col("date").between(F.lit(start), F.lit(end))
    ).select("date", "country_region", "province_state", "county", "case_type", "cases", "difference")


def ratio_of_averages(cases: DataFrame, country: str) -> DataFrame:
    """Mean deaths over mean confirmed per (country, date), where the mean confirmed is positive."""
    per_day = (
        cases.where(F.col("country_region") == country)
        .groupBy("country_region", "date")
        .agg(
            F.avg(F.when(F.col("case_type") == "Confirmed", F.col("cases"))).alias("cases"),
            F.avg(F.when(F.col("case_type") == "Deaths", F.col("cases"))).alias("deaths"),
        )
        .where(F.col("cases") > 0)
    )
    return per_day.select(
        "country_region", "date", "cases", "deaths", (F.col("deaths") / F.col("cases")).alias("cfr")
    )


def sums_up_to(cases: DataFrame, country: str, cutoff) -> DataFrame:
    """Cumulative and delta sums side by side per (country, case type) up to a date."""
    return (
        cases.where((F.col("country_region") == country) & (F.col("date") <= F.lit(cutoff)))
        .groupBy("country_region", "case_type")
        .agg(F.sum("cases").alias("sum_cases"), F.sum("difference").alias("sum_difference"))
    )


def running_totals(cases: DataFrame, country: str, since) -> DataFrame:
    """Running sum of daily differences, reported from ``since`` but counting all history.

    The filter on ``since`` must stay above the window (Catalyst only pushes
    partition-key filters through a window). Rows are first summed per date
    so the window sorts one row per (country, case type, date).
    """
    daily = (
        cases.where(F.col("country_region") == country)
        .groupBy("country_region", "case_type", "date")
        .agg(F.sum("difference").alias("day_sum"))
    )
    upto = Window.partitionBy("country_region", "case_type").orderBy("date")
    return (
        daily.withColumn("running_sum", F.sum("day_sum").over(upto))
        .where(F.col("date") >= F.lit(since))
        .select("country_region", "case_type", "date", "running_sum")
    )


def totals_after(cases: DataFrame, countries: Sequence[str], since) -> DataFrame:
    """Total cases per country spelling, date and type after ``since``, newest first."""
    return (
        cases.where(F.col("country_region").isin(list(countries)) & (F.col("date") > F.lit(since)))
        .groupBy("country_region", "date", "case_type")
        .agg(F.sum("cases").alias("total_cases"))
        .select("total_cases", "country_region", "date", "case_type")
        .orderBy(F.desc("date"), "country_region", "case_type")
    )


def reconcile(
    a: DataFrame, b: DataFrame, keys: Sequence[str], measure: str, rollup: str
) -> DataFrame:
    """Compare a table with its copy per key group, rolled up by ``rollup``.

    Both sides are tagged and unioned, then grouped once: grouping treats
    null keys as equal, which a join would not, and needs no join shuffle.
    A missing side or an all-null sum counts 0.
    """
    keys = list(keys)
    tagged = a.select(*keys, F.col(measure).alias("_a"), F.lit(None).cast("bigint").alias("_b")).unionByName(
        b.select(*keys, F.lit(None).cast("bigint").alias("_a"), F.col(measure).alias("_b"))
    )
    per_key = tagged.groupBy(*keys).agg(
        (F.coalesce(F.sum("_a"), F.lit(0)) - F.coalesce(F.sum("_b"), F.lit(0))).alias("variance")
    )
    return (
        per_key.withColumn("has_variance", F.col("variance") != 0)
        .groupBy(rollup, "has_variance")
        .agg(
            F.count(F.lit(1)).alias("count_of_records_for_date"),
            F.sum("variance").cast("bigint").alias("sum_of_variance"),
        )
        .select("count_of_records_for_date", "sum_of_variance", rollup, "has_variance")
    )


def population_by_prefix(blocks: DataFrame, width: int = 5) -> DataFrame:
    """Roll block-group population up to the first ``width`` characters of the code."""
    return blocks.groupBy(F.left(F.col("cbg"), F.lit(width)).alias("fips")).agg(
        F.sum("total_population").alias("county_population")
    )


def weekly_incidence(cases: DataFrame, blocks: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Confirmed new cases of the past seven days per 100,000 residents, for every county code and day with a reading.

    Of several loads of one reading the latest counts. Missing days and null
    differences add nothing; corrections count as they are. The window spans
    one row per day of a county, whatever the number of loads.
    """
    confirmed = cases.where(F.col("country_region").isin(*countries) & (F.col("case_type") == "Confirmed") & F.col("fips").isNotNull())
    readings = confirmed.groupBy("fips", "date").agg(F.max(F.struct("last_updated_date", "difference")).alias("latest"))
    week = Window.partitionBy("fips").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    sums = readings.select("fips", "date", F.sum("latest.difference").over(week).alias("new_cases_7d"))
    rate = F.col("new_cases_7d") * F.lit(100_000.0) / F.nullif(F.col("county_population"), F.lit(0))
    return sums.join(population_by_prefix(blocks), "fips", "left").select("fips", "date", "new_cases_7d", "county_population", rate.alias("incidence_per_100k"))


def at_risk(cases: DataFrame, blocks: DataFrame, country: str, day) -> DataFrame:
    """One day's confirmed cases per county beside its population and population at risk."""
    day_cases = (
        cases.where(
            (F.col("country_region") == country)
            & (F.col("date") == F.lit(day))
            & (F.col("case_type") == "Confirmed")
        )
        .groupBy("province_state", "county", "fips")
        .agg(F.sum("cases").alias("confirmed_cases"), F.sum("difference").alias("delta"))
    )
    # Only block groups of the day's counties are summed: a semi join on the
    # code prefix keeps the population aggregate proportional to one day.
    needed = day_cases.select("fips").where(F.col("fips").isNotNull()).distinct()
    relevant = blocks.join(needed, F.left(blocks["cbg"], F.lit(5)) == needed["fips"], "left_semi")
    pop = population_by_prefix(relevant)
    joined = day_cases.join(pop, "fips", "left")
    return joined.select(
        "fips",
        "confirmed_cases",
        "province_state",
        "county",
        F.lit(day).cast("date").alias("date"),
        "county_population",
        F.when(F.coalesce(F.col("delta"), F.lit(0)) > 0, F.col("county_population"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("at_risk"),
    )


def prefix_daily_mean(weather: DataFrame, country: str, prefix: str) -> DataFrame:
    """Daily mean air temperature over postal codes starting with ``prefix``."""
    return (
        weather.where((F.col("country") == country) & F.col("postal_code").startswith(prefix))
        .groupBy("date_valid_std")
        .agg(F.avg("avg_temperature_air_2m_f").alias("avg_temp"))
    )


def overlay(weather: DataFrame, cases: DataFrame, prefix: str, county: str, state: str, since) -> DataFrame:
    """A county's confirmed series beside the prefix's daily mean temperature, on date alone."""
    temps = prefix_daily_mean(weather, "US", prefix).withColumnRenamed("date_valid_std", "date")
    series = cases.where(
        (F.lower(F.col("county")) == F.lower(F.lit(county)))
        & (F.col("province_state") == state)
        & (F.col("case_type") == "Confirmed")
        & (F.col("date") >= F.lit(since))
    ).select("date", "county", "cases", F.col("difference").alias("cases_since_prev_day"))
    return series.join(temps, "date").select("date", "avg_temp", "county", "cases", "cases_since_prev_day")


def most_reported_county(cases: DataFrame, state: str, since) -> str | None:
    """The county of a state with the most confirmed rows since a date, in lower case; ties go to the first name."""
    rows = cases.where((F.col("province_state") == state) & (F.col("case_type") == "Confirmed") & (F.col("date") >= F.lit(since)))
    counties = rows.where(F.col("county").isNotNull()).groupBy(F.lower("county").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    first = counties.orderBy(F.desc("n"), "name").first()
    return first and first.name


# --- jobs ------------------------------------------------------------------


def regional_slice(
    spark: SparkSession, root: str, country: str = COUNTRY, province: str = PROVINCE,
    start=dt.date(2020, 4, 1), end=dt.date(2020, 4, 30),
) -> DataFrame:
    """First look at a region: its rows over a date range."""
    return region_rows(_cases(spark, root), country, province, start, end)


def fatality_ratio(spark: SparkSession, root: str, country: str = COUNTRY) -> DataFrame:
    """Deaths over confirmed cases per date, as a ratio of daily averages."""
    return ratio_of_averages(_cases(spark, root), country)


def cumulative_vs_delta(spark: SparkSession, root: str, country: str = COUNTRY, cutoff=dt.date(2020, 6, 30)) -> DataFrame:
    """Cumulative column and daily difference summed side by side up to a cutoff."""
    return sums_up_to(_cases(spark, root), country, cutoff)


def running_total_report(spark: SparkSession, root: str, country: str = COUNTRY, since=dt.date(2020, 12, 1)) -> DataFrame:
    """Running totals reported from a start date, counting earlier history."""
    return running_totals(_cases(spark, root), country, since)


def daily_totals(
    spark: SparkSession, root: str, countries: Sequence[str] = ("US", "United States"), since=dt.date(2020, 12, 1)
) -> DataFrame:
    """Totals per country spelling, date and type after a date."""
    return totals_after(_cases(spark, root), countries, since)


def county_population(spark: SparkSession, root: str) -> DataFrame:
    """Population per county code (block groups rolled up by code prefix)."""
    return population_by_prefix(read_table(spark, root, "population_blocks"))


def county_weekly_incidence(spark: SparkSession, root: str, countries: Sequence[str] = (COUNTRY, "US")) -> DataFrame:
    """Weekly incidence of every county and day, comparable between counties of any size."""
    return weekly_incidence(_cases(spark, root), read_table(spark, root, "population_blocks"), countries)


def population_at_risk(
    spark: SparkSession, root: str, day=dt.date(2020, 11, 6), country: str = COUNTRY,
    view_name: str = "population_at_risk",
) -> DataFrame:
    """Population at risk for one day; also saved as a temporary view."""
    result = at_risk(_cases(spark, root), read_table(spark, root, "population_blocks"), country, day)
    result.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def weather_overlay(
    spark: SparkSession, root: str, prefix: str = "100", county: str | None = None,
    state: str = PROVINCE, since=dt.date(2020, 6, 1), view_name: str = "weather_overlay",
) -> DataFrame:
    """Temperature beside one county's series, by default that of the state's most reported county; also saved as a temporary view."""
    cases = _cases(spark, root)
    county = county or most_reported_county(cases, state, since)
    result = overlay(read_table(spark, root, "weather_daily"), cases, prefix, county, state, since)
    result.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def weather_prefix_daily_mean(spark: SparkSession, root: str, country: str = "US", prefix: str = "100") -> DataFrame:
    """Daily mean temperature for a postal-code prefix, by date."""
    return prefix_daily_mean(read_table(spark, root, "weather_daily"), country, prefix).orderBy("date_valid_std")


def county_directory(spark: SparkSession, root: str, country: str = COUNTRY, day=dt.date(2020, 11, 6)) -> DataFrame:
    """Distinct county codes and names reported for a country on a date."""
    return (
        _cases(spark, root)
        .where((F.col("country_region") == country) & (F.col("date") == F.lit(day)))
        .select("fips", "province_state", "county")
        .distinct()
    )


def case_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed and death totals side by side per country and date."""
    return (
        _cases(spark, root)
        .groupBy("country_region", "date")
        .pivot("case_type", ["Confirmed", "Deaths"])
        .agg(F.sum("cases"))
        .select("country_region", "date", F.col("Confirmed").alias("confirmed"), F.col("Deaths").alias("deaths"))
    )


SERIES_KEYS = ["country_region", "province_state", "county", "case_type"]


def series_gaps(cases: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Quality of each cumulative series: missing days, falling values, conflicting copies.

    Repeated rows are first collapsed to one row per series and date (the
    greatest value, and whether copies disagree); that aggregation combines
    map-side, so a place with many repeated rows is collapsed before the
    shuffle. The window then runs per series over at most one row per date,
    so a task holds one series' calendar, never its raw copies. A fall is a
    day whose value is below the value of the previous day present in the
    series; a gap is a run of calendar days missing between two present days.
    Only series with at least one finding are returned.
    """
    keys = list(keys)
    per_day = cases.groupBy(*keys, "date").agg(
        F.max("cases").alias("cases"),
        (F.min("cases") < F.max("cases")).alias("conflicting"),
    )
    by_series = Window.partitionBy(*keys).orderBy("date")
    stepped = per_day.select(
        *keys,
        "date",
        "cases",
        "conflicting",
        (F.datediff("date", F.lag("date").over(by_series)) - 1).alias("missing_before"),
        (F.col("cases") < F.lag("cases").over(by_series)).alias("falls"),
    )
    report = stepped.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"),
        F.coalesce(F.sum("missing_before"), F.lit(0)).cast("bigint").alias("days_missing"),
        F.count_if(F.col("missing_before") > 0).alias("gaps"),
        F.coalesce(F.max("missing_before"), F.lit(0)).cast("bigint").alias("longest_gap"),
        F.count_if("falls").alias("decreases"),
        F.count_if("conflicting").alias("conflicting_days"),
        F.count_if(F.col("cases").isNull()).alias("null_case_days"),
    )
    return report.where(
        (F.col("days_missing") > 0)
        | (F.col("decreases") > 0)
        | (F.col("conflicting_days") > 0)
        | (F.col("null_case_days") > 0)
    )


def population_coverage(cases: DataFrame, blocks: DataFrame, width: int = 5) -> DataFrame:
    """County codes known to one side only: case-series counties without block groups, and the reverse.

    Population at risk gives a county without block groups a null
    population and never reports block groups of unknown counties; this
    lists both. Each side is tagged and the two are unioned and grouped once
    by code (no join), with partial aggregation map-side.
    """
    tagged = cases.where(F.col("fips").isNotNull()).select(
        "fips", F.lit(1).alias("_c"), F.lit(0).alias("_b"), F.lit(None).cast("string").alias("cbg"),
        F.lit(None).cast("bigint").alias("total_population"),
    ).unionByName(
        blocks.select(
            F.left(F.col("cbg"), F.lit(width)).alias("fips"), F.lit(0).alias("_c"), F.lit(1).alias("_b"), "cbg",
            "total_population",
        )
    )
    per_code = tagged.groupBy("fips").agg(
        F.sum("_c").cast("bigint").alias("case_rows"),
        F.count_distinct("cbg").alias("block_groups"),
        F.sum("total_population").alias("county_population"),
        F.sum("_b").alias("_blocks"),
    )
    return per_code.where((F.col("case_rows") == 0) | (F.col("_blocks") == 0)).select(
        "fips", "case_rows", "block_groups", "county_population",
        F.when(F.col("_blocks") == 0, "CASES_ONLY").otherwise("BLOCKS_ONLY").alias("coverage"),
    )


def county_population_coverage(spark: SparkSession, root: str) -> DataFrame:
    """QA before population at risk: county codes with cases but no population, or population but no cases."""
    return population_coverage(_cases(spark, root), read_table(spark, root, "population_blocks"))


WEATHER_KEYS = ["country", "postal_code", "date_valid_std"]


def repeated_readings(weather: DataFrame) -> DataFrame:
    """Postal-code days reported more than once, with the number of copies and of distinct readings.

    Daily means average every copy, so a repeated day weighs more and copies
    that disagree (one with a null value) shift the mean. Copies collapse per
    distinct row, then per day; both aggregations combine map-side.
    """
    per_reading = weather.groupBy(*weather.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_reading.groupBy(*WEATHER_KEYS)
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_readings"))
        .where(F.col("copies") > 1)
        .withColumn("conflicting", F.col("distinct_readings") > 1)
    )


def case_series_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Series QA before reconciliation: places whose daily series misses dates or whose total falls."""
    return series_gaps(_cases(spark, root))


def weather_repeated_readings(spark: SparkSession, root: str) -> DataFrame:
    """QA before weather overlays: postal-code days loaded more than once, and whether the copies disagree."""
    return repeated_readings(read_table(spark, root, "weather_daily"))


# --- reference SQL (DuckDB) for the default parameters ------------------------

REGIONAL_SLICE_SQL = """
SELECT date, country_region, province_state, county, case_type, cases, difference
FROM case_series
WHERE country_region = 'United States' AND province_state = 'South Carolina'
  AND date BETWEEN DATE '2020-04-01' AND DATE '2020-04-30'
"""

FATALITY_RATIO_SQL = """
SELECT country_region, date, cases, deaths, deaths / cases AS cfr FROM (
  SELECT country_region, date,
         AVG(cases) FILTER (WHERE case_type = 'Confirmed') AS cases,
         AVG(cases) FILTER (WHERE case_type = 'Deaths') AS deaths
  FROM case_series WHERE country_region = 'United States' GROUP BY 1, 2)
WHERE cases > 0
"""

CUMULATIVE_VS_DELTA_SQL = """
SELECT country_region, case_type, SUM(cases)::BIGINT AS sum_cases, SUM(difference)::BIGINT AS sum_difference
FROM case_series WHERE country_region = 'United States' AND date <= DATE '2020-06-30'
GROUP BY 1, 2
"""

RUNNING_TOTAL_REPORT_SQL = """
SELECT country_region, case_type, date, running_sum FROM (
  SELECT country_region, case_type, date,
         SUM(day_sum) OVER (PARTITION BY country_region, case_type ORDER BY date)::BIGINT AS running_sum
  FROM (SELECT country_region, case_type, date, SUM(difference) AS day_sum
        FROM case_series WHERE country_region = 'United States' GROUP BY 1, 2, 3))
WHERE date >= DATE '2020-12-01'
"""

DAILY_TOTALS_SQL = """
SELECT SUM(cases)::BIGINT AS total_cases, country_region, date, case_type
FROM case_series WHERE country_region IN ('US', 'United States') AND date > DATE '2020-12-01'
GROUP BY 2, 3, 4 ORDER BY date DESC
"""

COUNTY_POPULATION_SQL = """
SELECT LEFT(cbg, 5) AS fips, SUM(total_population)::BIGINT AS county_population
FROM population_blocks GROUP BY 1
"""

COUNTY_WEEKLY_INCIDENCE_SQL = """
WITH loads AS (
  SELECT fips, date, difference, ROW_NUMBER() OVER (PARTITION BY fips, date
         ORDER BY last_updated_date DESC NULLS LAST, difference DESC NULLS LAST) AS nth
  FROM case_series WHERE country_region IN ('United States', 'US') AND case_type = 'Confirmed' AND fips IS NOT NULL),
weeks AS (
  SELECT a.fips, a.date, SUM(b.difference)::BIGINT AS new_cases_7d
  FROM loads a JOIN loads b ON a.fips = b.fips AND b.date BETWEEN a.date - 6 AND a.date
  WHERE a.nth = 1 AND b.nth = 1 GROUP BY 1, 2),
people AS (SELECT left(cbg, 5) AS fips, SUM(total_population)::BIGINT AS county_population FROM population_blocks GROUP BY 1)
SELECT weeks.fips, date, new_cases_7d, county_population, new_cases_7d * 100000 / NULLIF(county_population, 0)::DOUBLE AS incidence_per_100k
FROM weeks LEFT JOIN people ON weeks.fips = people.fips
"""

POPULATION_AT_RISK_SQL = """
WITH pop AS (SELECT LEFT(cbg, 5) AS fips, SUM(total_population)::BIGINT AS county_population
             FROM population_blocks GROUP BY 1),
c AS (SELECT province_state, county, fips, SUM(cases)::BIGINT AS confirmed_cases, SUM(difference) AS delta
      FROM case_series
      WHERE country_region = 'United States' AND date = DATE '2020-11-06' AND case_type = 'Confirmed'
      GROUP BY 1, 2, 3)
SELECT c.fips, c.confirmed_cases, c.province_state, c.county, DATE '2020-11-06' AS date, p.county_population,
       (CASE WHEN COALESCE(c.delta, 0) > 0 THEN p.county_population ELSE 0 END)::BIGINT AS at_risk
FROM c LEFT JOIN pop p ON c.fips = p.fips
"""

WEATHER_OVERLAY_SQL = """
WITH w AS (SELECT date_valid_std AS date, AVG(avg_temperature_air_2m_f) AS avg_temp FROM weather_daily
           WHERE country = 'US' AND starts_with(postal_code, '100') GROUP BY 1)
SELECT c.date, w.avg_temp, c.county, c.cases, c.difference AS cases_since_prev_day
FROM case_series c JOIN w ON c.date = w.date
WHERE c.province_state = 'South Carolina' AND c.case_type = 'Confirmed' AND c.date >= DATE '2020-06-01'
  AND lower(c.county) = (
    SELECT lower(county) FROM case_series
    WHERE province_state = 'South Carolina' AND case_type = 'Confirmed' AND date >= DATE '2020-06-01' AND county IS NOT NULL
    GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)
"""

WEATHER_PREFIX_DAILY_MEAN_SQL = """
SELECT date_valid_std, AVG(avg_temperature_air_2m_f) AS avg_temp FROM weather_daily
WHERE country = 'US' AND starts_with(postal_code, '100') GROUP BY 1 ORDER BY 1
"""

COUNTY_DIRECTORY_SQL = """
SELECT DISTINCT fips, province_state, county FROM case_series
WHERE country_region = 'United States' AND date = DATE '2020-11-06'
"""

CASE_TYPE_PIVOT_SQL = """
SELECT country_region, date,
       SUM(cases) FILTER (WHERE case_type = 'Confirmed')::BIGINT AS confirmed,
       SUM(cases) FILTER (WHERE case_type = 'Deaths')::BIGINT AS deaths
FROM case_series GROUP BY 1, 2
"""

CASE_SERIES_GAP_CHECK_SQL = """
WITH per_day AS (
  SELECT country_region, province_state, county, case_type, date, MAX(cases) AS cases,
         MIN(cases) < MAX(cases) AS conflicting
  FROM case_series GROUP BY 1, 2, 3, 4, 5),
stepped AS (
  SELECT *, date_diff('day', LAG(date) OVER w, date) - 1 AS missing_before, cases < LAG(cases) OVER w AS falls
  FROM per_day
  WINDOW w AS (PARTITION BY country_region, province_state, county, case_type ORDER BY date)),
report AS (
  SELECT country_region, province_state, county, case_type, MIN(date) AS first_date, MAX(date) AS last_date,
         COUNT(*) AS days_present, COALESCE(SUM(missing_before), 0)::BIGINT AS days_missing,
         COUNT(*) FILTER (WHERE missing_before > 0) AS gaps, COALESCE(MAX(missing_before), 0)::BIGINT AS longest_gap,
         COUNT(*) FILTER (WHERE falls) AS decreases, COUNT(*) FILTER (WHERE conflicting) AS conflicting_days,
         COUNT(*) FILTER (WHERE cases IS NULL) AS null_case_days
  FROM stepped GROUP BY 1, 2, 3, 4)
SELECT * FROM report
WHERE days_missing > 0 OR decreases > 0 OR conflicting_days > 0 OR null_case_days > 0
"""

COUNTY_POPULATION_COVERAGE_SQL = """
WITH t AS (
  SELECT fips, 1 AS c, 0 AS b, NULL::VARCHAR AS cbg, NULL::BIGINT AS pop FROM case_series WHERE fips IS NOT NULL
  UNION ALL SELECT LEFT(cbg, 5), 0, 1, cbg, total_population FROM population_blocks)
SELECT fips, SUM(c)::BIGINT AS case_rows, COUNT(DISTINCT cbg) AS block_groups, SUM(pop)::BIGINT AS county_population,
       CASE WHEN SUM(b) = 0 THEN 'CASES_ONLY' ELSE 'BLOCKS_ONLY' END AS coverage
FROM t GROUP BY fips HAVING SUM(c) = 0 OR SUM(b) = 0
"""

WEATHER_REPEATED_READINGS_SQL = """
WITH per_reading AS (
  SELECT country, postal_code, date_valid_std, COUNT(*) AS copies FROM weather_daily
  GROUP BY country, postal_code, date_valid_std, avg_temperature_air_2m_f, min_temperature_air_2m_f,
           max_temperature_air_2m_f, tot_precipitation_in)
SELECT country, postal_code, date_valid_std, SUM(copies)::BIGINT AS copies, COUNT(*) AS distinct_readings,
       COUNT(*) > 1 AS conflicting
FROM per_reading GROUP BY 1, 2, 3 HAVING SUM(copies) > 1
"""
