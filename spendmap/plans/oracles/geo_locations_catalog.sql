-- geo_locations_catalog: DuckDB statement of the result, over the tables registered as views.
SELECT * FROM geo_locations
