"""Ad-click jobs over raw click lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumberyard.operators import clicks as ops
from lumberyard.sources.tables import read_table


def top_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three ads by clicks in each province."""
    return ops.top_ads_per_province(read_table(spark, data_dir, "click_lines").select("line"), 3)


def province_city_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per (province, city)."""
    return ops.province_city_click_counts(read_table(spark, data_dir, "click_lines").select("line"))


# DuckDB statement of the same results, used by the tests (tables as views by name).
_CLICK_PARTS_SQL = """
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS parts
  FROM click_lines WHERE line IS NOT NULL"""

TOP_ADS_PER_PROVINCE_SQL = f"""
WITH p AS ({_CLICK_PARTS_SQL}),
c AS (SELECT parts[2] AS province, parts[5] AS ad, count(*) AS clicks
      FROM p WHERE len(parts) >= 5 GROUP BY 1, 2)
SELECT province, ad, clicks, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad) AS rnk FROM c)
WHERE rnk <= 3
"""

PROVINCE_CITY_CLICK_COUNTS_SQL = f"""
WITH p AS ({_CLICK_PARTS_SQL})
SELECT parts[2] AS province, parts[3] AS city, count(*) AS clicks,
       count(DISTINCT parts[4]) AS users
FROM p WHERE len(parts) >= 5 GROUP BY 1, 2
"""
