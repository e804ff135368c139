"""tessera: labelled-image preparation, training and scoring as Spark jobs.

The package turns image shard files and JSON message lines into image
tables, applies reproducible augmentations as column expressions, fits
MLlib classifiers on tables or on each micro-batch of a stream, and reports
accuracy, macro precision and recall, F1 and confusion matrices as tables.

Layout:
    functions/  column expressions (pixel index maps, keyed draws, JSON records)
    operators/  DataFrame -> DataFrame jobs (images, metrics, quality, models, batching)
    sources/    readers for shard files, message lines and landed text files
    plans/      whole jobs over a folder of tables, one function per job
    streaming/  Structured Streaming jobs over landed message files and logs
"""

__version__ = "0.1.0"
