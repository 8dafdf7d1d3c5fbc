"""speechlink: linked speech, image and topic analytics on Spark.

The package turns scraped speech records, fetched web pages, text and image
embeddings and topic-model output into clean, linked and evaluated tables.
Every job is a DataFrame transformation; the modules are

- ``functions``: Column expressions (ids, text, lists, dates, geo, vectors, html)
- ``operators``: reusable DataFrame operators (ranking, vector means, gates)
- ``sources``: table loading, encoding checks, the image vector manifest
- ``plans``: the jobs, each a function ``(spark, folder) -> DataFrame``
- ``streaming``: incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
