"""Prepare a text corpus for language-model training: filtering, deduplication, redaction, encoding and layout.

Documents are rows with an integer ``doc_id`` and a ``text``. Each id identifies one text, but duplicate rows may occur.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
