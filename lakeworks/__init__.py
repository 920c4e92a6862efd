"""lakeworks: batch and streaming analytics jobs written on the Spark DataFrame API.

The package is organised by what a module does:

* ``sources``   readers and writers: raw line tables, regex-declared logs, XML rows,
                Kafka-shaped records, partitioned and keyed table layouts.
* ``functions`` column-expression builders (tokenising, hashing, coordinates).
* ``operators`` reusable DataFrame -> DataFrame operators (ranking, keyed-table
                updates, nested-field updates, skew handling, graph search,
                box joins, random batching, user-function hooks).
* ``plans``     end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` Structured Streaming versions of the page-view and log jobs.
"""

__version__ = "0.1.0"
