"""hourcast: hourly weather forecasts as Spark jobs.

Forecast responses are validated, flattened and upserted into a keyed raw
table partitioned by observation date; a staging view, a city dimension, an
hourly fact table and a daily summary are rebuilt from it, checked by data
quality rules, and served to reports. Every step is a DataFrame function so
Catalyst plans the whole chain.
"""

__all__ = ["schemas"]
