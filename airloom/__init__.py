"""airloom: a Spark-native warehouse for hourly air-quality and weather readings.

Raw hourly feeds (gas and weather parameters) become typed silver tables, a
star schema with hashed surrogate keys loaded year by year, and data marts for
dashboards. Every job is expressed with DataFrame / SQL operations so that
Catalyst and Tungsten plan it; Python only appears where Spark has no operator.
"""

__version__ = "0.1.0"
