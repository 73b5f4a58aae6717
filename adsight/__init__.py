"""adsight: ad-exchange log analytics and audience profiling on Spark DataFrames.

The package turns raw bidding logs into typed events, reports funnel and money
measures by dimension, tags events into device and person profiles, enriches
events with business areas from reverse-geocode responses, links device IDs
into people with connected components, and ingests a record stream that resumes
from saved offsets.  Every operator maps DataFrames to DataFrames with built-in
Spark expressions, so Catalyst prunes, pushes down and code-generates the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
