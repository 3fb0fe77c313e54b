"""Sources and sinks: landed tables, raw JSON responses, the web service, JDBC."""

from airshed.sources.landed import Landing

__all__ = ["Landing"]
