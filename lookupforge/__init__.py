"""Build, check and publish entity lookup tables with Spark.

A lookup is one wide row per entity key, assembled from several source
feeds: each feed is collapsed to one row per key (latest version or a
roll-up of child rows), the collapsed domains are left-joined onto a driving
domain, the result is checked against schema contracts and data-quality
gates, and it is published as an immutable, atomically switched version
that readers can query by key.
"""

__version__ = "0.1.0"
