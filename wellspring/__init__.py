"""wellspring: water-access survey analytics on Spark.

Turns field surveys of water sources into population-weighted access shares,
improvement recommendations, a validated project backlog and its reports.
Everything is expressed as DataFrame plans so that Catalyst and the adaptive
executor choose the physical strategy; see README.md for the module map.
"""

__version__ = "0.1.0"
