-- The greatest name of each region.
SELECT region, max(region_name) AS region_name FROM chart_regions GROUP BY region
