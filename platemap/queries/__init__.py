"""Predefined jobs over a data directory, each with the signature ``(spark, data_dir)``.

They run the jobs in ``platemap.plans`` and ``platemap.streaming`` with standard parameters. Jobs
that modify a table work on a copy in the shared directory and leave the data directory unchanged.
"""

TOPICS = (
    "ingest",
    "storage",
    "quality",
    "search",
    "viewports",
    "catchments",
    "sites",
    "hotspots",
    "serving",
    "learning",
    "streams",
)
