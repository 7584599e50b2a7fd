"""Prepare LLM training data from raw text: extract, filter, deduplicate, mix and pack.

All operators follow the same conventions. Added columns overwrite input columns of the same name, and all
other columns pass through. Null text is treated as empty, and empty input produces empty output. Results
never depend on row order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
