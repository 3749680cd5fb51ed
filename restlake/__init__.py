"""restlake: Spark jobs for data that lives behind JSON/REST APIs.

The package turns the traffic of a client that talks to many described APIs
into tables: stored API descriptions become a method and parameter catalog,
submitted calls become validated requests, attempt logs become outcome and
error reports, snapshot exports become minimal merge patches packed into
batches, ranged media replies become whole objects, and webhook deliveries
become a deduplicated notification state, in batch or as a stream.

Layout:

* ``sources``   -- readers for the stored tables and description files.
* ``functions`` -- reusable column expressions (HTTP rules, JSON, URLs, MIME).
* ``operators`` -- DataFrame-to-DataFrame operators, one concern per module.
* ``plans``     -- named jobs that read a data folder and run operators.
* ``streaming`` -- Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
