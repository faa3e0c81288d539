"""Spark order analytics for a commerce network.

Raw order, shipment and catalog feeds are cleaned into fact tables, which are aggregated into
marts by day, category and *lane* (a seller district and buyer district pair).
"""

__version__ = "0.1.0"
