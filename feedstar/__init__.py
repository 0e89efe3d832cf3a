"""feedstar: paged JSON outage feeds to a queryable star schema, on Spark.

The package turns the daily plant-outage figures that a remote service
publishes as paged JSON (per generator, per plant and national) into typed
silver snapshots, a plant dimension and three daily outage facts, and answers
the filtered, joined and paged queries a dashboard asks of them.  Every step is
a DataFrame transformation, so the work is partitioned and shuffled by Spark.

Subpackages:

* ``functions``  column expressions: strict parsing, labels, number formats.
* ``sources``    readers for landed feeds and saved page responses, and a
                 Python data source that fetches pages in parallel.
* ``operators``  DataFrame -> DataFrame building blocks: facts, dimension
                 upserts, constraint checks, run cutoffs, row numbering.
* ``plans``      end-to-end jobs and queries over a folder of tables.
* ``sinks``      snapshot writes and atomic, versioned table publishing.
* ``streaming``  Structured Streaming jobs that keep facts and records current.
"""

__version__ = "0.1.0"
