"""Shipment revenue analytics on Spark.

Turns raw parcel shipment records into a dimension-keyed revenue fact: it
enriches shipments with weight, air routing and geography, assigns pricing
zones and weight slabs, matches the monthly rate card, computes delivery,
return, payment, priority and pickup charges, and rolls them up.
"""

__version__ = "0.1.0"
