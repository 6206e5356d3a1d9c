"""tessera: DataFrame and Structured Streaming jobs for messy operational data.

The package is organised by what a data team touches:

- ``sources``   readers for Parquet tables, text files, message-bus dumps and sinks
- ``functions`` column-level building blocks (cleaning, parsing, JSON flattening,
                exact quantiles, vector distances)
- ``operators`` DataFrame -> DataFrame transforms (star schema, nested changes,
                dead letters, features, models, time series, vector search)
- ``streaming`` Structured Streaming jobs built from the same operators
- ``plans``     end-to-end jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
