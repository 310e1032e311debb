"""hourglass: hourly roll-ups and funnel reporting for job-advert traffic on Spark.

The package turns a raw log of advert interactions (clicks, applications and
their qualification) into an hourly fact table, keeps that table current from
batch loads or a message stream, and answers the dashboard and audit queries
built on it.  Everything is expressed as DataFrame transformations so Catalyst
plans the scans, shuffles and joins.
"""

__all__ = ["schemas", "session"]
