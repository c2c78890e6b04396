"""regwatch: Spark jobs that turn raw workplace-safety enforcement records into analysis tables.

The package is organised by role:

* ``sources``   reading landed snapshots, zipped CSV shards, stored web pages and typed ingest.
* ``functions`` Column expressions: citation-code normalisation, HTML text cleaning, addresses.
* ``operators`` DataFrame -> DataFrame building blocks (scoping, narratives, rule lookup,
  geocoding, versioning, penalties, profiles, sketches, graph components).
* ``plans``     the composed jobs: consolidation, rule tables, state reports, bookmark runs,
  the nightly refresh.
* ``streaming`` Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
