"""DuckDB statement of the header normalisation of delivered files."""

FEED_HEADERS_SQL = r"""
WITH first AS (
  SELECT file_name, min(line) AS line, count(*) AS deliveries
  FROM feed_lines WHERE line_no = 1 GROUP BY file_name
), names AS (
  SELECT file_name, deliveries, starts_with(line, chr(65279)) AS has_bom,
         string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''), ',')
           AS raw
  FROM first
)
SELECT file_name, has_bom,
       list_transform(raw, lambda n: CASE regexp_replace(n, '^\s+|\s+$', '', 'g')
         WHEN '城市' THEN 'city' WHEN '监测点' THEN 'station' WHEN '日期' THEN 'obs_date'
         WHEN '质量等级' THEN 'grade' WHEN 'AQI指数' THEN 'aqi' WHEN 'PM2.5' THEN 'pm25'
         WHEN 'PM10' THEN 'pm10' WHEN 'So2' THEN 'so2' WHEN 'No2' THEN 'no2' WHEN 'Co' THEN 'co'
         WHEN 'O3' THEN 'o3' ELSE regexp_replace(n, '^\s+|\s+$', '', 'g') END) AS columns,
       deliveries
FROM names
"""
