"""airshed: an air-quality warehouse and reporting engine on PySpark.

Landed service responses (countries, station listings, station sensor lists and
sensor readings) are cleaned, validated and merged into a snowflake-schema
warehouse with per-station, per-pollutant load watermarks, and reported on for
any number of requested localities at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
