"""Prepare a text corpus for training a language model.

``language``          language identification using rank-order profiles.
``privacy``           detection of PII and the terms that reveal it.
``phrase_index``      benchmark decontamination using a positional inverted index.
``near_duplicates``   near-duplicate clustering using a chosen-path similarity join.
``repeated_bytes``    repeated byte string detection using a Burrows-Wheeler transform.
``repeated_words``    detection of passages copied from earlier documents using suffix trees.
``syncmers``          fingerprints for locating overlap between two texts.
``licences``          licence notice detection using each notice's rarest words.
``mixing``            resampling of sources to target weights.
``token_files``       token id storage in seekable zstandard files.

``documents`` defines their shared input contract, and ``queries`` runs each on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
