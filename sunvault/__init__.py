"""sunvault: Spark jobs that build and maintain renewable-energy forecasting archives.

The library covers four kinds of data:

* solar (PV) meter readings fetched from a reading feed,
* geostationary satellite scans,
* numerical weather prediction (NWP) runs,
* weekly air-quality forecast files.

Every operator is a plain function from DataFrames to DataFrames, so it composes
with ``DataFrame.transform``.  Jobs in :mod:`sunvault.jobs` wire the operators to
the raw tables of a data folder and are what a scheduler would run.
"""

__all__ = ["specs", "session"]
