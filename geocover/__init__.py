"""Address and service-coverage analytics on Spark.

The package turns a provider's street and house catalog into geocodable
addresses, attaches stored geocoder results, combines coverage across
providers, flattens an administrative catalog into a numbered location
hierarchy and answers map questions (sites, filters, facets, statistics,
clusters).  Everything is expressed with Spark DataFrame operations.

Layout:

* ``functions``  -- Column expressions (address text, numbers, JSON bodies, map geometry).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- table readers, CSV/JSON sinks and response ingestion.
* ``plans``      -- one function per report or job, taking a tables folder.
* ``streaming``  -- the restartable, incremental geocoding job.
"""

__version__ = "0.1.0"
