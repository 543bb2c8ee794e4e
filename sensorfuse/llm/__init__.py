"""Prepare text corpora for training language models.

``warc``             read and write web archives, and make whole-file gzip archives seekable
``quality``          score quality with a sparse ensemble of interpretable rules
``context_mixing``   measure bits per byte under an adaptive model; ``unigrams`` is its baseline
``top_k``            run exact top-k inner product search
``language``         identify the language
``line_dedup``       deduplicate runs of lines, keeping the first occurrence
``simhash``          cluster near duplicates
``mixing``           sample documents to match target domain and source proportions
``toxicity``         score toxicity and locate the offending sentences
``decontamination``  detect exact and fuzzy matches of benchmark items
``collocations``     extract phrases of strongly associated words
``packing``          pack token ids into training sequences with little padding
``vector_codes``     compress vectors to a few bytes each
``queries``          run each of these as a job on a directory of tables

Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- duplicate rows get the same result, and empty input produces empty output;
- other columns pass through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
