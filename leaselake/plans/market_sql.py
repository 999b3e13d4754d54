"""Reference SQL (DuckDB dialect) for the market analyses: every pair is listed."""

from __future__ import annotations

from leaselake.plans.layers_sql import with_layers

COMPARABLE_RENTS_SQL = with_layers(
    """
SELECT p.property_id, p.monthly_rent, count(o.monthly_rent) AS comparables,
       median(o.monthly_rent) AS comparable_rent,
       (p.monthly_rent - median(o.monthly_rent)) / median(o.monthly_rent) * 100 AS gap_pct
FROM (SELECT *, row_number() OVER () AS place FROM silver_property) p
LEFT JOIN (SELECT *, row_number() OVER () AS place FROM silver_property) o
  ON p.city_id = o.city_id AND p.place != o.place AND p.area_m2 > 0
 AND abs(o.area_m2 - p.area_m2) * 10 <= p.area_m2
 AND p.city_id IN (SELECT city_id FROM rent_city)
GROUP BY p.place, p.property_id, p.monthly_rent
"""
)

MARKET_TRENDS_BY_CITY_SQL = with_layers(
    """
SELECT * FROM (WITH dated AS (SELECT *, year(term_date) * 12 + month(term_date) AS m FROM geo WHERE term_date IS NOT NULL),
cities AS (SELECT DISTINCT city_name, state_name FROM dated),
months AS (SELECT unnest(range((SELECT min(m) FROM dated), (SELECT max(m) FROM dated) + 1)) AS m),
series AS (
  SELECT c.city_name, c.state_name, months.m, count(d.m) AS demand, median(d.amount) AS price
  FROM cities c CROSS JOIN months
  LEFT JOIN dated d ON d.city_name = c.city_name AND d.state_name = c.state_name AND d.m = months.m
  GROUP BY ALL)
SELECT c.city_name, c.state_name,
       median((b.demand - a.demand) / (b.m - a.m)) AS demand_trend,
       median((b.price - a.price) / (b.m - a.m)) AS price_trend
FROM cities c
LEFT JOIN series a ON a.city_name = c.city_name AND a.state_name = c.state_name
LEFT JOIN series b ON b.city_name = c.city_name AND b.state_name = c.state_name AND a.m < b.m
GROUP BY ALL)
"""
)
