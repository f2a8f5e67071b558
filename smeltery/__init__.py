"""Smeltery turns raw CRM and ERP feeds into an audited star schema on Spark.

Feeds are ingested as is into *bronze*, cleansed into *silver* and published to *gold* as
dimensions and a sales fact table.
"""

__version__ = "0.1.0"
