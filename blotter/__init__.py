"""blotter: Spark jobs for public-safety incident records.

The package loads an incident extract and its code lookups, cleans them,
and answers a family of reports (counts by time, place and category,
running totals, peaks, pivots, radius searches, data-quality profiles,
spatial hot spots and forecasts).  Every report is a DataFrame
transformation, so Catalyst plans it and the work runs distributed.

Layout:
    schemas     declared input and output schemas
    sources     readers and writers (Parquet, CSV, JDBC)
    functions   column expressions (cleaning, distances, normal forms)
    operators   reusable DataFrame steps (joins, rankings, windows, graphs)
    plans       the reports and jobs built from those steps
    streaming   Structured Streaming jobs over arriving incident files
"""

__version__ = "0.1.0"
