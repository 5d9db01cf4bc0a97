"""tributary: text, wide-column, graph, learning and sentiment jobs on Spark DataFrames.

Every job is a function from DataFrames (or an input folder) to DataFrames, so
that the same logic runs in batch, in Structured Streaming micro-batches and in
tests.  Sub-packages:

* ``sources``   - explicit schemas, table readers and line parsers
* ``functions`` - reusable column expressions (tokenizer, number grammar, key hashes)
* ``operators`` - DataFrame-to-DataFrame building blocks (word counts, cells, graphs, models)
* ``plans``     - end-to-end jobs over an input folder, one function per job
* ``streaming`` - the streaming forms of the jobs
"""

__all__ = ["session"]
