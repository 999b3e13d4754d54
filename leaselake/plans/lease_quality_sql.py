"""Reference SQL (DuckDB dialect) for the lease corrections and the reasons
leases leave the reports, stated over the layer definitions."""

from __future__ import annotations

from leaselake.plans.layers_sql import with_layers

LEASE_CORRECTIONS_SQL = with_layers(
    """
SELECT lease_id, count(*) AS versions, min(amount) AS min_amount, max(amount) AS max_amount
FROM bronze_lease GROUP BY lease_id HAVING count(*) > 1
"""
)

ORPHAN_LEASES_BY_REASON_SQL = with_layers(
    """
SELECT reason, count(*) AS lease_count, CAST(sum(amount) AS BIGINT) AS amount FROM (
  SELECT l.amount,
         CASE WHEN l.property_id IS NULL THEN 'property_missing'
              WHEN l.property_id NOT IN (SELECT property_id FROM bronze_property WHERE property_id IS NOT NULL)
                THEN 'property_unknown'
              WHEN l.property_id NOT IN (SELECT property_id FROM silver_property WHERE property_id IS NOT NULL)
                THEN 'property_rejected'
              WHEN l.location_id IS NULL THEN 'location_missing'
              WHEN l.location_id NOT IN (SELECT location_id FROM dim_location) THEN 'location_outside_dimension'
              ELSE 'geo' END AS reason
  FROM bronze_lease l WHERE l.amount > 0)
GROUP BY reason
"""
)
