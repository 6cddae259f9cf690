"""imgtune: image-classification data work on Apache Spark.

The package prepares image datasets, fine-tunes a VGG-style convolutional
network on them with synchronous mini-batch SGD, and scores and evaluates
image tables. Every job is a Spark plan over tables: image files, class lists,
network definitions, weights, snapshots and training logs.

Layout:

* ``sources``   -- table schemas, file listings, image decoding, snapshot and
  log stores.
* ``functions`` -- column expressions and small per-row helpers (path labels,
  image codecs, pixel arithmetic, ranking expressions, seeded hashes).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (versioning,
  validation, splits, batches, scoring, gradients, SGD, metrics).
* ``plans``     -- whole jobs and reports over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the ingest, scoring and
  monitoring jobs.
"""

__version__ = "0.1.0"
