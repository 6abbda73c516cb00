"""Pattern mining: linked incidents, geographic hotspots and co-occurring characteristics."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.patterns import (
    frequent_label_sets,
    find_hotspots,
    group_linked_incidents,
)
from blotter.plans import shared_sql as sql
from blotter.sources.datasets import read_incidents


def link_incidents_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents connected by shared source URLs to detect duplicate reports."""
    return group_linked_incidents(read_incidents(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high incident density using coordinates instead of place names."""
    return find_hotspots(
        read_incidents(spark, data_dir), cells_per_degree=100, min_records=3
    )


HOTSPOT_AREAS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x,
        count(*) AS records
    FROM incidents WHERE {sql.HAS_VALID_COORDINATES} GROUP BY ALL HAVING records >= 3),
rows_around AS (SELECT cell_y, cell_x, cell_y + unnest([-1, 0, 1]) AS near_y FROM cells),
around AS (SELECT *, cell_x + unnest([-1, 0, 1]) AS near_x FROM rows_around),
least(cell_y, cell_x, area) USING KEY (cell_y, cell_x) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM cells
    UNION ALL
    SELECT around.cell_y, around.cell_x, min(near.area)
    FROM least AS near
    JOIN around ON near.cell_y = near_y AND near.cell_x = near_x
    JOIN recurring.least AS known ON known.cell_y = around.cell_y AND known.cell_x = around.cell_x
    WHERE near.area < known.area GROUP BY 1, 2)
SELECT cell_y, cell_x, records, area[1] AS area_y, area[2] AS area_x,
    count(*) OVER (PARTITION BY area) AS area_cells,
    (sum(records) OVER (PARTITION BY area))::BIGINT AS area_records
FROM cells JOIN least USING (cell_y, cell_x)
"""


def frequent_characteristic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of incident characteristics with a minimum support of 1%."""
    incidents_df = read_incidents(spark, data_dir)
    return frequent_label_sets(incidents_df, "incident_characteristics", one_in=100)


FREQUENT_CHARACTERISTIC_SETS_SQL = """
WITH RECURSIVE baskets AS (
    SELECT list_sort(list_distinct(
            [x FOR x IN string_split(incident_characteristics, '|') IF x <> ''])) AS items,
        count(*) AS weight
    FROM incidents WHERE len(items) > 0 GROUP BY 1),
found(members, items, weight, support) AS (
    SELECT []::VARCHAR[], items, weight, 0::HUGEINT FROM baskets
    UNION ALL
    SELECT list_append(members, item), items, weight,
        sum(weight) OVER (PARTITION BY members, item) AS with_item
    FROM (SELECT *, unnest(items) AS item FROM found)
    WHERE len(members) = 0 OR item > members[-1]
    QUALIFY 100 * with_item >= (SELECT sum(weight) FROM baskets))
SELECT DISTINCT array_to_string(members, '||') AS labels, len(members)::INT AS size,
    support::BIGINT AS count, support / (SELECT sum(weight) FROM baskets) AS share
FROM found WHERE len(members) > 0
"""
