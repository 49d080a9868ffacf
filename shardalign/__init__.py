"""shardalign: line up embedding vectors with the sharded image dataset they came from.

An inference job writes vectors in its own order, one ``img_emb_<n>.npy`` file
and one row-aligned ``metadata_<n>.parquet`` file per input shard.  Each metadata
row carries the sample key of its image: image-shard digits followed by
image-index digits.  The reorder job puts every vector at row ``img_index`` of
``img_emb_<img_shard>.npy`` and fills the holes with zeros, so that row *i* of an
output file is the embedding of image *i* of that image shard.

Subpackages:

- ``functions``: Column expressions (key splitting, file names, vector tests).
- ``operators``: DataFrame operators (pairing, validation, placement, gap
  filling, verification, download and timing statistics).
- ``sources``: readers and writers for ``.npy`` shards, metadata, tar shards and
  URL lists.
- ``plans``: whole jobs and the named queries over a dataset folder.
- ``streaming``: Structured Streaming versions of the monitoring queries and the
  incremental reorder.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Executors need not have this package installed: functions and classes of
# the package that run in tasks (file readers and writers) travel by value.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
