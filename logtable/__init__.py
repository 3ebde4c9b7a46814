"""logtable: keyed event logs (message topics exported as tables) processed with Spark.

The library turns framed-Avro and JSON topic tables into typed tables and back,
keeps the latest state per key from a changelog, joins events to the table
version that was current when they happened, and hands records to a downstream
service with bounded retry, a failure table and committed positions.

Layout:
    sources/    reading and writing topic tables, the schema registry, consumer positions
    functions/  column expressions: int keys, Avro and JSON codecs
    operators/  DataFrame -> DataFrame building blocks (changelog tables, as-of join,
                delivery with retry, topic profiling)
    plans/      the jobs of the delivery-notification application, each a function of
                (spark, data_dir) returning a DataFrame
    streaming/  the standing (Structured Streaming) forms of those jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
